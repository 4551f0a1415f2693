SELECT account_id, txn_date,
       sum(debit)::DECIMAL(28, 2) AS debit_sum, sum(credit)::DECIMAL(28, 2) AS credit_sum,
       (sum(credit) - sum(debit))::DECIMAL(28, 2) AS net_amount,
       avg(debit) AS debit_mean, avg(credit) AS credit_mean
FROM ledger_entries
GROUP BY ALL
