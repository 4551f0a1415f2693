SELECT account_id, strftime(txn_date, '%Y-%m') AS month_year, category,
       count(*) AS transaction_count, sum(debit)::DECIMAL(28, 2) AS debit_sum,
       sum(credit)::DECIMAL(28, 2) AS credit_sum, max(debit) AS debit_max
FROM ledger_entries
GROUP BY ALL
