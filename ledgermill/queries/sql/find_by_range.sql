SELECT txn_id, account_id, txn_date, description, debit, credit, category
FROM ledger_entries
WHERE strftime(txn_date, '%Y-%m-%d') BETWEEN '2025-01-01' AND '2025-06-31'
  AND debit BETWEEN 1000 AND 10000
