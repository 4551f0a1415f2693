-- uses: merchant_transactions
WITH monthly AS (
  SELECT date_trunc('month', txn_date) AS month_start, merchant_name,
         sum(debit)::DECIMAL(28, 2) AS total_spent, count(*) AS transaction_count,
         count(DISTINCT account_id) AS account_count
  FROM merchant_transactions
  GROUP BY ALL
), ranked AS (
  SELECT *, sum(total_spent) OVER (PARTITION BY month_start) AS month_spent,
         row_number() OVER (PARTITION BY month_start ORDER BY total_spent DESC, merchant_name)
           AS rank_no
  FROM monthly
)
SELECT strftime(m.month_start, '%Y-%m') AS month_year, m.rank_no::INT AS rank_no, m.merchant_name,
       m.total_spent, m.transaction_count, m.account_count,
       100 * m.total_spent::DOUBLE / nullif(m.month_spent, 0) AS spend_share,
       p.rank_no AS previous_rank
FROM ranked m
LEFT JOIN ranked p
  ON p.merchant_name = m.merchant_name AND p.month_start + INTERVAL 1 MONTH = m.month_start
WHERE m.rank_no <= 10
