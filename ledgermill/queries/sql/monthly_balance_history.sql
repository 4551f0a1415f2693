-- uses: document_banks
WITH closing AS (
  SELECT account_id, bank_name, txn_date, balance
  FROM ledger_entries JOIN document_banks USING (document_id)
  QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id, bank_name, txn_date
    ORDER BY page_no DESC, table_no DESC, row_no DESC, txn_id DESC)
), days AS (
  SELECT account_id,
         unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS day
  FROM ledger_entries GROUP BY account_id
), bank_days AS (
  SELECT * FROM days JOIN (SELECT DISTINCT account_id, bank_name FROM closing) USING (account_id)
), held AS (
  SELECT d.account_id, day, sum(balance) AS total, bool_or(balance < 0) AS is_overdrawn
  FROM bank_days d ASOF JOIN closing c
    ON c.account_id = d.account_id AND c.bank_name = d.bank_name AND day >= txn_date
  GROUP BY ALL
)
SELECT account_id, strftime(day, '%Y-%m') AS month_year, count(*)::INT AS day_count,
       avg(total) AS average_balance, min(total)::DECIMAL(28, 2) AS lowest_balance,
       first(day ORDER BY total, day) AS lowest_date,
       arg_max(total, day)::DECIMAL(28, 2) AS closing_balance,
       count_if(is_overdrawn)::INT AS overdrawn_days
FROM held GROUP BY ALL
