-- uses: keyword_matches
SELECT txn_id, coalesce(arg_min(label, priority), 'OTHER') AS transaction_category
FROM ledger_entries LEFT JOIN keyword_matches USING (txn_id)
GROUP BY txn_id
