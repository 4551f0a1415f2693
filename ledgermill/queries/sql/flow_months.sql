-- Both flows of every account, category and month, zero-filled. Growth is worked out in whole
-- numbers, so that halves go to even exactly.
WITH sums AS (
  SELECT account_id, category, strftime(txn_date, '%Y-%m') AS month_year,
         sum(debit)::DECIMAL(28, 2) AS debit, sum(credit)::DECIMAL(28, 2) AS credit
  FROM ledger_entries
  GROUP BY ALL
), filled AS (
  SELECT account_id, category, month_year, unnest(['expense', 'income']) AS flow,
         unnest([coalesce(debit, 0), coalesce(credit, 0)]) AS amount
  FROM (SELECT DISTINCT account_id, category FROM sums)
  JOIN (SELECT DISTINCT account_id, month_year FROM sums) USING (account_id)
  LEFT JOIN sums USING (account_id, category, month_year)
), neighbours AS (
  SELECT *, lag(amount) OVER series AS previous,
         count(*) OVER (PARTITION BY account_id, category, flow) - row_number() OVER series
           AS months_left
  FROM filled
  WINDOW series AS (PARTITION BY account_id, category, flow ORDER BY month_year)
), fractions AS (
  SELECT *, abs((amount - previous) * 1000000)::HUGEINT AS n,
         nullif(abs(previous * 100), 0)::HUGEINT AS d
  FROM neighbours
)
SELECT * EXCLUDE (n, d),
       coalesce((sign(amount - previous) * sign(previous)
                 * (n // d + (2 * (n % d) + n // d % 2 > d)::INT))::DECIMAL(28, 0) * 0.0001,
                0)::DECIMAL(28, 4) AS growth
FROM fractions
