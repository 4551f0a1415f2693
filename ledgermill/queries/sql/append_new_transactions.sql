-- uses: parse_statement_rows
WITH merged AS (
  SELECT account_id, txn_date, debit, credit, false AS is_added FROM ledger_entries
  UNION ALL
  SELECT account_id, txn_date, debit, credit, true
  FROM parse_statement_rows
  ANTI JOIN ledger_entries USING (account_id, document_id, page_no, table_no, row_no)
)
SELECT account_id, strftime(txn_date, '%Y-%m') AS month_year,
       count(*) FILTER (NOT is_added) AS stored_count, count(*) FILTER (is_added) AS added_count,
       sum(debit)::DECIMAL(28, 2) AS debit_sum, sum(credit)::DECIMAL(28, 2) AS credit_sum
FROM merged
GROUP BY ALL
