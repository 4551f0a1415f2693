-- uses: category_trends
SELECT account_id,
       sum(if(flow = 'income', total_amount, 0))::DECIMAL(28, 2) AS total_income,
       sum(if(flow = 'expense', total_amount, 0))::DECIMAL(28, 2) AS total_expense,
       (total_income - total_expense)::DECIMAL(28, 2) AS net_balance,
       count(*) FILTER (flow = 'income') AS income_categories_count,
       count(*) FILTER (flow = 'expense') AS expense_categories_count,
       if(total_income > 0, 100 * net_balance::DOUBLE / total_income, 0) AS savings_rate,
       if(total_expense > 0, total_income::DOUBLE / total_expense, 0) AS income_vs_expense_ratio,
       CASE sign(net_balance) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'balanced' END
         AS overall_financial_health,
       first(category ORDER BY total_amount DESC, category) FILTER (flow = 'income')
         AS top_income_category,
       first(category ORDER BY total_amount DESC, category) FILTER (flow = 'expense')
         AS top_expense_category
FROM (SELECT DISTINCT account_id FROM ledger_entries) LEFT JOIN category_trends USING (account_id)
GROUP BY account_id
