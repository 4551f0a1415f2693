WITH headers AS (
  SELECT bank_key, if(json_valid(layout_json), layout_json, '{}')::JSON -> 'header' AS header
  FROM bank_layouts
), fields AS (
  SELECT bank_key, header, unnest(json_keys(header)) AS field_name FROM headers
), aliases AS (
  SELECT bank_key, field_name, unnest((header -> field_name)::VARCHAR[]) AS spelling FROM fields
)
SELECT DISTINCT bank_key, field_name, lower(spelling) AS header_alias
FROM aliases
WHERE spelling IS NOT NULL
