SELECT account_id, count(*) AS transaction_count,
       sum(debit)::DECIMAL(28, 2) AS debit_sum, avg(debit) AS debit_mean,
       sum(debit + credit)::DECIMAL(28, 2) AS turnover_sum, avg(debit + credit) AS turnover_mean
FROM ledger_entries
WHERE category = 'GROCERY' AND txn_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'
GROUP BY account_id
