-- uses: flow_months
SELECT account_id, category, month_year,
       max(amount) FILTER (flow = 'expense') AS debit_sum,
       max(amount) FILTER (flow = 'income') AS credit_sum,
       max(growth) FILTER (flow = 'expense') AS debit_growth,
       max(growth) FILTER (flow = 'income') AS credit_growth
FROM flow_months
GROUP BY ALL
