-- uses: upi_details
WITH listed AS (
  SELECT txn_id, account_id, txn_date, description, debit, credit, category FROM ledger_entries
)
SELECT 'april_first' AS search_name, * FROM listed WHERE txn_date = DATE '2025-04-01'
UNION ALL
SELECT 'april_grocery', * FROM listed
WHERE strftime(txn_date, '%Y-%m') = '2025-04' AND category = 'GROCERY'
  AND txn_id IN (SELECT txn_id FROM upi_details WHERE send_to = 'MERCHANT')
