-- The entries of each list setting. DuckDB's upper() does not expand the sharp s by itself.
WITH lists AS (
  SELECT setting_name,
         [regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
          FOR piece IN string_split(setting_value, ',')] AS pieces
  FROM app_settings
  WHERE setting_name NOT IN ('ENV', 'COLLECTION_NAME', 'COMBINED_FILE')
), entries AS (
  SELECT setting_name, generate_subscripts(kept, 1) AS list_pos, unnest(kept) AS piece
  FROM (SELECT setting_name, [piece FOR piece IN pieces IF piece <> ''] AS kept FROM lists)
)
SELECT setting_name, list_pos::INT AS list_pos,
       if(setting_name = 'DATE_FORMAT', piece, upper(replace(piece, 'ß', 'SS'))) AS keyword
FROM entries
