-- uses: described_entries
WITH lines AS (
  SELECT txn_id, contains(fields[1], 'AXIS') AS by_terminal,
         len(string_split(text, '/')) >= if(by_terminal, 5, 3) AS is_complete,
         CASE WHEN NOT is_complete THEN NULL
              WHEN by_terminal THEN ['', stripped[2], stripped[3], stripped[5]]
              ELSE [stripped[2], '', '', stripped[3]] END AS parts
  FROM described_entries
  WHERE kind = 'atm'
)
SELECT txn_id, is_complete, parts[1] AS atm_name, parts[2] AS terminal_id,
       parts[3] AS reference_id, parts[4] AS atm_location
FROM lines
