-- uses: net_trends
WITH sides AS (
  SELECT account_id, category,
         sum(if(flow = 'expense', total_amount, 0))::DECIMAL(28, 2) AS total_expense_amount,
         sum(if(flow = 'income', total_amount, 0))::DECIMAL(28, 2) AS total_income_amount,
         coalesce(max(trend_direction) FILTER (flow = 'expense'), 'N/A') AS expense_trend_direction,
         coalesce(max(trend_direction) FILTER (flow = 'income'), 'N/A') AS income_trend_direction
  FROM category_trends
  GROUP BY ALL
), counts AS (
  SELECT account_id, category,
         count(*) FILTER (debit > 0 AND category <> 'PERSONAL') AS expenses,
         count(*) FILTER (credit > 0 AND category <> 'PERSONAL') AS incomes
  FROM ledger_entries
  GROUP BY ALL
)
SELECT account_id, category, total_expense_amount, total_income_amount, total_net AS net_amount,
       net_category_type AS category_type, expenses AS expense_transaction_count,
       incomes AS income_transaction_count, expenses + incomes AS total_transaction_count,
       expenses > 0 AS has_expense, incomes > 0 AS has_income,
       expense_trend_direction, income_trend_direction,
       if(incomes > expenses, 'income', if(expenses > 0, 'expense', 'inactive')) AS primary_activity
FROM sides JOIN counts USING (account_id, category) JOIN net_trends USING (account_id, category)
