-- uses: described_entries
WITH lines AS (
  SELECT txn_id, regexp_replace(text, '[\t-\r\x85\pZ]', ' ', 'g') AS spaced,
         coalesce(nullif(regexp_extract(spaced, 'CHQ *\d+ *([A-Z]+)', 1), ''),
                  nullif(regexp_extract(spaced, 'CHEQUE *\d+ *([A-Z]+)', 1), '')) AS bank
  FROM described_entries
  WHERE kind = 'cheque'
)
SELECT txn_id, nullif(regexp_extract(spaced, 'CHQ *(\d+)', 1), '') AS cheque_number,
       bank[1] || lower(bank[2:]) AS cheque_bank
FROM lines
