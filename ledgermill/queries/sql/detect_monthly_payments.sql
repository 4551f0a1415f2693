-- uses: recurring_flags
WITH days AS (
  SELECT account_id, txn_date,
         regexp_replace(regexp_replace(text, '\d', '', 'g'),
                        '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS payee_text,
         arg_min(debit, txn_id) AS amount, bool_or(is_recurring) AS is_recurring
  FROM described_entries JOIN recurring_flags USING (txn_id)
  WHERE debit > 0
  GROUP BY ALL
), gaps AS (
  SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY account_id, payee_text ORDER BY txn_date)
              AS gap
  FROM days
  WHERE payee_text <> ''
)
SELECT account_id, payee_text, count(*) AS payment_days,
       min(txn_date) AS first_date, max(txn_date) AS last_date,
       arg_max(amount, txn_date) AS last_amount, bool_or(is_recurring) AS has_keyword
FROM gaps
GROUP BY account_id, payee_text
HAVING count(*) >= 4 AND 4 * count(*) FILTER (gap BETWEEN 26 AND 35) >= 3 * count(gap)
