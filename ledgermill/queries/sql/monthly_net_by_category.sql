-- uses: category_trends
SELECT account_id, category, month_year,
       sum(if(flow = 'income', amount, 0))::DECIMAL(28, 2) AS income_amount,
       sum(if(flow = 'expense', amount, 0))::DECIMAL(28, 2) AS expense_amount,
       (income_amount - expense_amount)::DECIMAL(28, 2) AS net_amount
FROM flow_months SEMI JOIN category_trends USING (account_id, flow, category)
GROUP BY account_id, category, month_year
