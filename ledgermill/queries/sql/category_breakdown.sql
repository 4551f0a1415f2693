SELECT account_id, category, count(*) AS transaction_count,
       sum(debit)::DECIMAL(28, 2) AS debit_sum, avg(debit) AS debit_mean,
       row_number() OVER (PARTITION BY account_id ORDER BY sum(debit) DESC, category)::INT
         AS rank_no
FROM ledger_entries
GROUP BY account_id, category
