-- uses: apply_category_edits, categorize_transactions
SELECT l.category AS old_category,
       coalesce(e.category, nullif(transaction_category, 'OTHER'), l.category) AS new_category,
       CASE WHEN e.category IS NOT NULL THEN 'edit' WHEN transaction_category <> 'OTHER' THEN 'rule'
            ELSE 'stored' END AS decided_by,
       count(*) AS transaction_count, count(DISTINCT l.account_id) AS account_count,
       sum(debit)::DECIMAL(28, 2) AS debit_sum
FROM ledger_entries l
JOIN categorize_transactions USING (txn_id)
LEFT JOIN apply_category_edits e USING (txn_id)
GROUP BY ALL
