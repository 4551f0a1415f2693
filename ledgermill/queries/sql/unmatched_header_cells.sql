-- uses: detect_statement_headers
WITH shown AS (
  SELECT DISTINCT account_id, document_id, layout_key, header_text,
         debit_index + credit_index + balance_index IS NULL AS is_incomplete
  FROM detect_statement_headers
  JOIN normalized_cells USING (account_id, document_id, page_no, table_no, row_no)
  ANTI JOIN load_bank_layouts ON bank_key = layout_key AND header_alias = header_text
  WHERE header_text <> ''
)
SELECT layout_key, header_text, count(*) AS statement_count,
       count(*) FILTER (is_incomplete) AS incomplete_count
FROM shown
GROUP BY ALL
