-- uses: match_transfers
WITH RECURSIVE links AS (
  SELECT out_account_id AS a, in_account_id AS b FROM match_transfers
  UNION
  SELECT in_account_id, out_account_id FROM match_transfers
), reach (account_id, other) AS (
  SELECT account_id, account_id FROM ledger_entries
  UNION
  SELECT account_id, b FROM reach JOIN links ON a = other
), members AS (
  SELECT account_id, min(other) AS group_id FROM reach GROUP BY account_id
), sent AS (
  SELECT out_account_id AS account_id, sum(amount) AS amount FROM match_transfers GROUP BY ALL
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(amount) OVER (PARTITION BY group_id), 0)::DECIMAL(28, 2) AS internal_amount
FROM members LEFT JOIN sent USING (account_id)
