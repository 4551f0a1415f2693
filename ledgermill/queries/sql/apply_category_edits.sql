-- uses: labelled_edits
SELECT txn_id, account_id, l.category AS old_category, label AS category, edit_id,
       count(*) OVER (PARTITION BY txn_id) AS valid_edit_count
FROM labelled_edits JOIN ledger_entries l USING (txn_id)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY edited_at DESC, edit_id DESC) = 1
