SELECT txn_id, account_id, category, count(edit_id)::INT AS edit_count,
       coalesce(list({'edit_id': edit_id, 'new_category': new_category} ORDER BY edited_at, edit_id)
                  FILTER (edit_id IS NOT NULL), []) AS edits
FROM ledger_entries LEFT JOIN (SELECT DISTINCT * FROM category_edits) USING (txn_id)
GROUP BY txn_id, account_id, category
