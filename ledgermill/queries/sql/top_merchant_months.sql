-- uses: ranked_merchants
WITH visits AS (
  SELECT *, strftime(txn_date, '%Y-%m') AS month_year FROM merchant_transactions
)
SELECT account_id, merchant_name, month_year, coalesce(sum(debit), 0)::DECIMAL(28, 2) AS debit_sum
FROM ranked_merchants
JOIN (SELECT DISTINCT account_id, month_year FROM visits) USING (account_id)
LEFT JOIN visits USING (account_id, merchant_name, month_year)
WHERE rank_no <= 10
GROUP BY ALL
