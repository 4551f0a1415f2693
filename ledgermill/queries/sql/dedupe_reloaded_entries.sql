-- uses: original_entries
SELECT txn_id, account_id, txn_date, debit, credit, category, copy_count FROM original_entries
