-- uses: top_merchant_months, merchant_visit_gaps, detect_payment_method
WITH months AS (
  SELECT account_id, merchant_name,
         first(month_year ORDER BY debit_sum DESC, month_year) AS most_active_month,
         first(month_year ORDER BY debit_sum, month_year) AS least_active_month
  FROM top_merchant_months
  GROUP BY ALL
), habits AS (
  SELECT account_id, merchant_name,
         string_agg(DISTINCT category, ',' ORDER BY category) AS categories_used,
         string_agg(DISTINCT payment_method, ',' ORDER BY payment_method) AS payment_methods_used
  FROM merchant_transactions JOIN detect_payment_method USING (txn_id)
  GROUP BY ALL
)
SELECT account_id, rank_no, merchant_name, total_spent, transaction_count, average_transaction,
       median_transaction, 1 / (transaction_volatility::DOUBLE + 1) AS spending_consistency,
       most_active_month, least_active_month, avg_days_between_visits, visit_frequency,
       first_transaction, last_transaction, categories_used, payment_methods_used
FROM ranked_merchants
JOIN months USING (account_id, merchant_name)
JOIN habits USING (account_id, merchant_name)
JOIN merchant_visit_gaps USING (account_id, merchant_name)
