-- uses: judged_rows
SELECT account_id, document_id, page_no, table_no, row_no, outcome FROM judged_rows
