-- uses: original_entries
WITH legs AS (
  SELECT *, split_part(description, '/', 3) AS reference_no
  FROM original_entries
  WHERE regexp_full_match(reference_no, '\d{12}') AND reference_no <> '000000000000'
  QUALIFY count(*) OVER (PARTITION BY reference_no, debit, credit) = 1
)
SELECT o.txn_id AS out_txn_id, i.txn_id AS in_txn_id,
       o.account_id AS out_account_id, i.account_id AS in_account_id,
       reference_no, o.debit AS amount, (i.txn_date - o.txn_date)::INT AS days_apart
FROM legs o JOIN legs i USING (reference_no)
WHERE o.debit > 0 AND o.credit = 0 AND i.debit = 0 AND i.credit = o.debit
  AND i.txn_date - o.txn_date BETWEEN 0 AND 3
