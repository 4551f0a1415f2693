-- uses: original_entries
WITH lines AS (
  SELECT *, row_number() OVER in_order AS line_no,
         balance - (lag(balance) OVER in_order + credit - debit) AS difference
  FROM original_entries
  WINDOW in_order AS (PARTITION BY account_id, document_id ORDER BY page_no, table_no, row_no)
)
SELECT account_id, document_id, count(*) AS line_count,
       arg_min(balance + debit - credit, line_no)::DECIMAL(28, 2) AS opening_balance,
       arg_max(balance, line_no) AS closing_balance,
       count(*) FILTER (difference <> 0) AS break_count,
       arg_min(txn_id, line_no) FILTER (difference <> 0) AS first_break_txn_id,
       coalesce(sum(difference), 0)::DECIMAL(28, 2) AS unexplained_amount
FROM lines
GROUP BY ALL
