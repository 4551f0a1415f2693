-- uses: normalized_cells
WITH headers AS (
  SELECT account_id, document_id, page_no, table_no, row_no,
         max(cell_index) FILTER (field_name = 'date') AS date_index,
         max(cell_index) FILTER (field_name = 'description') AS description_index,
         max(cell_index) FILTER (field_name = 'debit') AS debit_index,
         max(cell_index) FILTER (field_name = 'credit') AS credit_index,
         max(cell_index) FILTER (field_name = 'balance') AS balance_index
  FROM normalized_cells
  JOIN load_bank_layouts ON bank_key = layout_key AND header_alias = header_text
  GROUP BY ALL
), firsts AS (
  SELECT * FROM headers
  WHERE date_index IS NOT NULL AND description_index IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id, document_id ORDER BY page_no, table_no, row_no)
)
SELECT *
FROM (SELECT account_id, document_id FROM identify_bank)
LEFT JOIN firsts USING (account_id, document_id)
