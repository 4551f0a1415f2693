SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY debit DESC, txn_id)::INT AS rank_no,
       txn_id, txn_date, description, debit, category
FROM ledger_entries
WHERE category <> 'PERSONAL'
QUALIFY rank_no <= 10
