-- uses: recurring_flags
SELECT account_id, month_year, count(*) FILTER (is_recurring) AS recurring_count,
       sum(if(is_recurring, debit, 0))::DECIMAL(28, 2) AS recurring_debit,
       sum(debit)::DECIMAL(28, 2) AS debit_sum,
       recurring_debit::DOUBLE / nullif(debit_sum, 0) AS recurring_share
FROM described_entries JOIN recurring_flags USING (txn_id)
GROUP BY account_id, month_year
