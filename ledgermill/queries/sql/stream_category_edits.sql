-- uses: apply_category_edits
SELECT l.account_id, coalesce(e.category, l.category) AS category, count(*) AS transaction_count,
       sum(debit)::DECIMAL(28, 2) AS debit_sum, count(edit_id) AS edited_count
FROM ledger_entries l LEFT JOIN apply_category_edits e USING (txn_id)
GROUP BY ALL
