WITH spread AS (
  SELECT account_id, debit, credit, unnest(['year', 'quarter', 'month']) AS period_kind,
         unnest([strftime(txn_date, '%Y'), strftime(txn_date, '%YQ') || quarter(txn_date),
                 strftime(txn_date, '%Y-%m')]) AS period_name
  FROM ledger_entries
)
SELECT account_id, period_kind, period_name, count(*) AS transaction_count,
       sum(debit)::DECIMAL(28, 2) AS debit_sum, avg(debit) AS debit_mean, max(debit) AS debit_max,
       sum(credit)::DECIMAL(28, 2) AS credit_sum, avg(credit) AS credit_mean,
       max(credit) AS credit_max, (sum(credit) - sum(debit))::DECIMAL(28, 2) AS net_amount
FROM spread
GROUP BY ALL
