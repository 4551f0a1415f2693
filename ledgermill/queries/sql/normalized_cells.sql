-- Every non-empty cell in the form in which it is compared with header aliases.
-- uses: identify_bank
WITH cells AS (
  SELECT account_id, document_id, page_no, table_no, row_no,
         (generate_subscripts(cells, 1) - 1)::INT AS cell_index, unnest(cells) AS cell
  FROM raw_rows
)
SELECT DISTINCT account_id, document_id, page_no, table_no, row_no, cell_index, layout_key,
       lower(cell)
         .regexp_replace('\(cid:[0-9]+\)', ' ', 'g')
         .regexp_replace('[\t-\r\x85\pZ]+', ' ', 'g')
         .regexp_replace('[^a-z0-9 ]', '', 'g')
         .trim() AS header_text
FROM cells JOIN identify_bank USING (account_id, document_id)
WHERE cell <> ''
