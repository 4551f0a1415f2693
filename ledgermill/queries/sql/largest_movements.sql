SELECT row_number() OVER (ORDER BY debit + credit DESC, txn_id)::INT AS rank_no,
       txn_id, account_id, txn_date, description, category,
       (debit + credit)::DECIMAL(28, 2) AS turnover
FROM ledger_entries
QUALIFY rank_no <= 100
