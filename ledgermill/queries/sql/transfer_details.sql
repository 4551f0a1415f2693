-- uses: titled_fields
SELECT txn_id, fields[1] AS details_source,
       CASE fields[2] WHEN 'MB' THEN 'Mobile Banking' WHEN 'IB' THEN 'Internet Banking'
                      ELSE 'Other Transfer' END AS banking_type,
       fields[3] AS transaction_id, person.titled AS recipient_name, bank.titled AS recipient_bank
FROM described_entries
JOIN titled_fields person ON person.field = stripped[4]
JOIN titled_fields bank ON bank.field = stripped[5]
WHERE kind = 'transfer'
