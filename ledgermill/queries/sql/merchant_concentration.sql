-- uses: ranked_merchants
SELECT account_id, count(*) AS total_unique_merchants,
       100 * sum(total_spent) FILTER (rank_no <= 5)::DOUBLE / nullif(sum(total_spent), 0)
         AS top_5_share,
       100 * sum(total_spent) FILTER (rank_no <= 10)::DOUBLE / nullif(sum(total_spent), 0)
         AS top_10_share,
       1 - max(total_spent)::DOUBLE / nullif(sum(total_spent), 0) AS merchant_diversity_score
FROM ranked_merchants
GROUP BY account_id
