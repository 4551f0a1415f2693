-- The title-cased form of every field that can hold a name.
-- uses: described_entries
SELECT field,
       coalesce(array_to_string(
         [run[1] || lower(run[2:])
          FOR run IN regexp_extract_all(field, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.')], ''), '') AS titled
FROM (SELECT DISTINCT unnest(stripped[4:6]) AS field FROM described_entries)
