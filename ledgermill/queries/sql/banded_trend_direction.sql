-- uses: category_trends
SELECT account_id, flow, category,
       min(month_year) AS from_month, arg_min(amount, month_year) AS from_amount,
       max(month_year) AS to_month, arg_max(amount, month_year) AS to_amount,
       CASE WHEN to_amount > 1.1 * from_amount THEN 'increasing'
            WHEN to_amount < 0.9 * from_amount THEN 'decreasing'
            ELSE 'stable' END AS trend_direction
FROM flow_months SEMI JOIN category_trends USING (account_id, flow, category)
WHERE months_left < 3
GROUP BY account_id, flow, category
