-- uses: category_trends
SELECT account_id, flow, category,
       '{' || string_agg('"' || month_year || '":' || amount, ',' ORDER BY month_year) || '}'
         AS monthly_amounts
FROM flow_months SEMI JOIN category_trends USING (account_id, flow, category)
GROUP BY account_id, flow, category
