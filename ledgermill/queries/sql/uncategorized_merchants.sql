-- uses: merchant_transactions, categorize_transactions
WITH missed AS (
  SELECT *, count(nullif(category, 'OTHER')) OVER (PARTITION BY merchant_name, category) AS votes
  FROM merchant_transactions JOIN categorize_transactions USING (txn_id)
  WHERE transaction_category = 'OTHER' AND merchant_name <> ''
)
SELECT merchant_name, count(*) AS transaction_count, count(DISTINCT account_id) AS account_count,
       sum(debit)::DECIMAL(28, 2) AS debit_sum,
       first(category ORDER BY votes DESC, category) FILTER (votes > 0) AS usual_category,
       max(votes) AS usual_count
FROM missed
GROUP BY merchant_name
