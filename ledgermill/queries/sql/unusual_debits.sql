-- uses: original_entries
SELECT txn_id, account_id, txn_date, category, debit,
       count(*) OVER history AS history_count, avg(debit) OVER history AS history_mean
FROM original_entries
WHERE debit > 0 AND category <> 'PERSONAL'
WINDOW history AS (PARTITION BY account_id, category ORDER BY txn_date
                   RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY history_count >= 5 AND debit * history_count > 5 * sum(debit) OVER history
