SELECT unnest(['monthly', 'combined']) AS export_kind, *
FROM (
  SELECT account_id, strftime(txn_date, '%Y-%m') AS month_year, count(*) AS transaction_count,
         sum(debit)::DECIMAL(28, 2) AS debit_sum, sum(credit)::DECIMAL(28, 2) AS credit_sum,
         sum(length(description))::BIGINT AS description_chars
  FROM ledger_entries
  GROUP BY ALL
)
