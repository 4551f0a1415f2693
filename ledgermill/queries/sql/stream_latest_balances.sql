-- uses: document_banks
SELECT account_id, bank_name, txn_id, txn_date, balance,
       count(*) OVER (PARTITION BY account_id, bank_name) AS transaction_count
FROM ledger_entries JOIN document_banks USING (document_id)
QUALIFY 1 = row_number() OVER (
  PARTITION BY account_id, bank_name
  ORDER BY txn_date DESC, page_no DESC, table_no DESC, row_no DESC, txn_id DESC)
