-- uses: categorize_transactions
SELECT setting_name, keyword, label AS category, count(txn_id) AS match_count,
       count(*) FILTER (transaction_category = label) AS win_count,
       sum(if(transaction_category = label, debit, 0))::DECIMAL(28, 2) AS won_debit
FROM category_keywords
LEFT JOIN keyword_matches USING (setting_name, keyword, label)
LEFT JOIN categorize_transactions USING (txn_id)
GROUP BY ALL
