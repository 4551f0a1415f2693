-- uses: request_matches
SELECT request_id, txn_id, account_id, txn_date, description, debit, credit, category
FROM request_matches
WHERE request_kind = 'find'
