-- Each account's merchants, largest first.
-- uses: merchant_stats
SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY total_spent DESC, merchant_name)::INT
            AS rank_no
FROM merchant_stats
