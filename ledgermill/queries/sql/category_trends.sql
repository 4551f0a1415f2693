-- uses: flow_months, non_personal_flows
SELECT account_id, flow, category, sum(amount)::DECIMAL(28, 2) AS total_amount,
       avg(amount) AS average_monthly,
       first(month_year ORDER BY amount DESC, month_year) AS peak_month, max(amount) AS peak_amount,
       first(month_year ORDER BY amount, month_year) AS lowest_month, min(amount) AS lowest_amount,
       CASE sign(max(amount - previous) FILTER (months_left = 0))
         WHEN 1 THEN 'increasing' WHEN -1 THEN 'decreasing' ELSE 'stable' END AS trend_direction,
       coalesce(stddev_samp(amount), 0) AS volatility, 100 * avg(growth) AS growth_rate,
       avg(amount) FILTER (months_left < 3) AS recent_3_month_avg
FROM flow_months SEMI JOIN non_personal_flows USING (account_id, flow)
GROUP BY account_id, flow, category
HAVING sum(amount) <> 0
