WITH spread AS (
  SELECT account_id, debit, credit,
         unnest([dayname(txn_date), if(isodow(txn_date) > 5, 'weekend', 'weekday')]) AS day_group
  FROM ledger_entries
)
SELECT account_id, day_group, count(*) AS transaction_count,
       sum(debit)::DECIMAL(28, 2) AS debit_sum, avg(debit) AS debit_mean,
       sum(credit)::DECIMAL(28, 2) AS credit_sum, avg(credit) AS credit_mean
FROM spread
GROUP BY ALL
