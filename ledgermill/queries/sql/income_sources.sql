-- uses: match_transfers
WITH credits AS (
  SELECT account_id, strftime(txn_date, '%Y-%m') AS month_year, credit,
         CASE WHEN txn_id IN (SELECT in_txn_id FROM match_transfers) THEN 'transferred'
              WHEN category IN ('SALARY', 'INTEREST_INCOME') THEN 'earned'
              ELSE 'other' END AS origin
  FROM original_entries
  WHERE credit > 0
)
SELECT account_id, month_year,
       sum(if(origin = 'earned', credit, 0))::DECIMAL(28, 2) AS earned_credit,
       sum(if(origin = 'transferred', credit, 0))::DECIMAL(28, 2) AS transferred_credit,
       sum(if(origin = 'other', credit, 0))::DECIMAL(28, 2) AS other_credit,
       sum(credit)::DECIMAL(28, 2) AS total_credit,
       earned_credit::DOUBLE / total_credit AS earned_share
FROM credits
GROUP BY account_id, month_year
