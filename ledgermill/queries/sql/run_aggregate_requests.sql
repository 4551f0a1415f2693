-- uses: request_matches
WITH measured AS (
  SELECT request_id, account_id,
         CASE WHEN group_field IS NULL THEN 'all'
              WHEN group_field = 'category' THEN category
              WHEN group_field = 'month_year' THEN strftime(txn_date, '%Y-%m')
              WHEN group_field = 'day_of_week' THEN dayname(txn_date) END AS group_value,
         CASE coalesce(measure_name, 'debit')
           WHEN 'debit' THEN debit WHEN 'turnover' THEN debit + credit END AS amount
  FROM request_matches
  WHERE request_kind = 'aggregate'
)
SELECT request_id, group_value, account_id, count(*) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount, avg(amount) AS average_amount
FROM measured
WHERE group_value IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
