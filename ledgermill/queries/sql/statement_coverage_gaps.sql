-- uses: document_banks
WITH covered AS (
  SELECT DISTINCT account_id, bank_name, date_trunc('month', txn_date) AS month_start
  FROM ledger_entries JOIN document_banks USING (document_id)
), steps AS (
  SELECT *, lead(month_start) OVER (PARTITION BY account_id, bank_name ORDER BY month_start)
              AS next_start
  FROM covered
)
SELECT account_id, bank_name,
       strftime(month_start + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
       strftime(next_start - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
       (date_diff('month', month_start, next_start) - 1)::INT AS missing_months
FROM steps
WHERE missing_months > 0
