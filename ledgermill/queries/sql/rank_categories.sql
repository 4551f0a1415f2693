-- uses: category_trends
SELECT account_id, flow,
       row_number() OVER (PARTITION BY account_id, flow ORDER BY total_amount DESC, category)::INT
         AS rank_no,
       category, total_amount, average_monthly, peak_month, trend_direction, growth_rate
FROM category_trends
QUALIFY rank_no <= 3
