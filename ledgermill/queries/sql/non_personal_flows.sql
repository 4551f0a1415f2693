WITH flows AS (
  SELECT txn_id, unnest(['expense', 'income']) AS flow, account_id, txn_date, category,
         unnest([debit, credit]) AS amount
  FROM ledger_entries
)
SELECT * FROM flows WHERE category <> 'PERSONAL' AND amount > 0
