-- uses: document_banks, load_bank_layouts
SELECT account_id, document_id, bank_name, upper(split_part(bank_name, ' ', 1)) AS layout_key,
       layout_key IN (SELECT bank_key FROM load_bank_layouts) AS has_layout
FROM (SELECT DISTINCT account_id, document_id FROM raw_rows)
JOIN document_banks USING (document_id)
