-- uses: titled_fields, load_keyword_rules
SELECT txn_id, fields[1] AS details_source,
       CASE WHEN starts_with(fields[2], 'P2P') OR EXISTS (
                   SELECT 1 FROM load_keyword_rules
                   WHERE setting_name = 'PERSONAL_TYPE'
                     AND (contains(fields[4], keyword) OR contains(fields[2], keyword)))
              THEN 'PERSONAL'
            WHEN fields[2][:3] IN ('P2M', 'P2A') THEN 'MERCHANT'
            ELSE '' END AS send_to,
       fields[3] AS transaction_id, person.titled AS recipient_name, bank.titled AS recipient_bank
FROM described_entries
JOIN titled_fields person ON person.field = stripped[4]
JOIN titled_fields bank ON bank.field = stripped[6]
WHERE kind = 'upi'
