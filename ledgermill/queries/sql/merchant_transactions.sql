-- uses: upi_details
SELECT txn_id, account_id, recipient_name AS merchant_name, txn_date, debit, credit, category
FROM ledger_entries JOIN upi_details USING (txn_id)
WHERE send_to = 'MERCHANT'
