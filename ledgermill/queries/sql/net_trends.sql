-- uses: monthly_net_by_category
SELECT account_id, category, sum(net_amount)::DECIMAL(28, 2) AS total_net,
       CASE sign(total_net) WHEN 1 THEN 'income_generating' WHEN -1 THEN 'expense_category'
                            ELSE 'balanced' END AS net_category_type,
       avg(net_amount) AS average_monthly_net,
       coalesce(stddev_samp(net_amount), 0) AS net_volatility
FROM monthly_net_by_category
GROUP BY account_id, category
