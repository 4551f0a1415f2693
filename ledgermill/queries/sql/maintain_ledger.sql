-- uses: original_entries, parse_statement_rows, labelled_edits, category_keywords
WITH line_edits AS (
  SELECT account_id, document_id, page_no, table_no, row_no,
         first(label ORDER BY edited_at DESC, edit_id DESC) AS by_hand
  FROM labelled_edits JOIN ledger_entries USING (txn_id)
  GROUP BY ALL
), lines AS (
  SELECT account_id, txn_date, description, debit, credit, category AS stored, by_hand,
         false AS is_new
  FROM original_entries
  LEFT JOIN line_edits USING (account_id, document_id, page_no, table_no, row_no)
  ANTI JOIN parse_statement_rows USING (account_id, document_id)
  UNION ALL
  SELECT account_id, txn_date, description, debit, credit, 'OTHER', NULL, true
  FROM parse_statement_rows
), rule_labels AS (
  SELECT description, arg_min(label, priority) AS by_rule
  FROM (SELECT DISTINCT description, upper(replace(description, 'ß', 'SS')) AS text FROM lines)
  JOIN category_keywords
    ON if(setting_name = 'EMI_LIST', starts_with(text, keyword), contains(text, keyword))
  GROUP BY description
)
SELECT account_id, strftime(txn_date, '%Y-%m') AS month_year,
       coalesce(by_hand, by_rule, stored) AS category, count(*) AS transaction_count,
       count(*) FILTER (is_new) AS new_count, count(by_hand) AS edited_count,
       sum(debit)::DECIMAL(28, 2) AS debit_sum, sum(credit)::DECIMAL(28, 2) AS credit_sum
FROM lines LEFT JOIN rule_labels USING (description)
GROUP BY ALL
