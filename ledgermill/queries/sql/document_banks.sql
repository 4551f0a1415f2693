-- The bank of every document id in the ledger and the extracted rows.
-- uses: load_keyword_rules
SELECT document_id, coalesce(arg_max(keyword, list_pos) || ' BANK', 'UnknownBank') AS bank_name
FROM (SELECT document_id FROM ledger_entries UNION SELECT document_id FROM raw_rows)
LEFT JOIN (SELECT * FROM load_keyword_rules WHERE setting_name = 'MY_BANKS')
  ON contains(upper(replace(split_part(document_id, '_', 1), 'ß', 'SS')), keyword)
GROUP BY document_id
