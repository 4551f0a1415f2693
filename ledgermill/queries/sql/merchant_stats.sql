-- Means and medians are taken in cents, where a half is exact in binary.
-- uses: merchant_transactions
SELECT account_id, merchant_name, count(*) AS transaction_count,
       sum(debit)::DECIMAL(28, 2) AS total_spent,
       (round_even(sum(cents) / count(*), 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS average_transaction,
       (round_even(median(cents), 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS median_transaction,
       max(debit) AS largest_transaction, min(debit) AS smallest_transaction,
       stddev_samp(debit)::DECIMAL(18, 2) AS transaction_volatility
FROM (SELECT *, (debit * 100)::DOUBLE AS cents FROM merchant_transactions)
GROUP BY ALL
