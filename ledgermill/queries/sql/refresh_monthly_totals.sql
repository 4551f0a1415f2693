SELECT account_id, strftime(txn_date, '%Y-%m') AS month_year, count(*) AS transaction_count,
       sum(debit)::DECIMAL(28, 2) AS debit_sum, sum(credit)::DECIMAL(28, 2) AS credit_sum,
       sum(sum(credit) - sum(debit)) OVER (PARTITION BY account_id ORDER BY month_year)
         ::DECIMAL(28, 2) AS running_net,
       max(CASE WHEN epoch(loaded_at) < epoch(DATE '2025-01-01') THEN 1
                WHEN epoch(loaded_at) < epoch(DATE '2025-07-01') THEN 2 ELSE 3 END) AS last_batch
FROM ledger_entries
GROUP BY account_id, month_year
