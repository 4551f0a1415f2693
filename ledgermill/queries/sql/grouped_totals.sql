-- uses: enrich_transactions, document_banks
WITH spread AS (
  SELECT account_id, debit, credit,
         unnest(['bank_name', 'payment_method', 'amount_range']) AS group_field,
         unnest([bank_name, payment_method, amount_range]) AS group_value
  FROM ledger_entries
  JOIN enrich_transactions USING (txn_id, account_id)
  JOIN document_banks USING (document_id)
)
SELECT account_id, group_field, group_value, count(*) AS transaction_count,
       sum(debit)::DECIMAL(28, 2) AS debit_sum, avg(debit) AS debit_mean,
       sum(debit + credit)::DECIMAL(28, 2) AS turnover_sum, avg(debit + credit) AS turnover_mean
FROM spread
GROUP BY ALL
