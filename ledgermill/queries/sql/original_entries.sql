-- The first stored copy of each statement line, with the number of its copies.
SELECT *, count(*) OVER line AS copy_count
FROM ledger_entries
WINDOW line AS (PARTITION BY account_id, document_id, page_no, table_no, row_no)
QUALIFY txn_id = min(txn_id) OVER line
