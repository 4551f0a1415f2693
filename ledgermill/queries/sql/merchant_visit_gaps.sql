-- uses: merchant_transactions
WITH visits AS (
  SELECT *, txn_date - lag(txn_date) OVER (
              PARTITION BY account_id, merchant_name ORDER BY txn_date) AS gap
  FROM merchant_transactions
)
SELECT account_id, merchant_name, count(*) AS visit_count,
       min(txn_date) AS first_transaction, max(txn_date) AS last_transaction,
       coalesce(avg(gap), 0) AS avg_days_between_visits,
       CASE WHEN avg_days_between_visits < 14 THEN 'regular'
            WHEN avg_days_between_visits < 30 THEN 'occasional' ELSE 'rare' END AS visit_frequency
FROM visits
GROUP BY account_id, merchant_name
