SELECT count(DISTINCT account_id) AS account_count,
       min(txn_date) AS period_start, max(txn_date) AS period_end, count(*) AS total_transactions,
       sum(debit)::DECIMAL(28, 2) AS total_spent, sum(credit)::DECIMAL(28, 2) AS total_received,
       avg(debit) AS average_debit, median(debit::DOUBLE) AS median_debit,
       max(debit) AS max_debit, min(debit) AS min_debit, stddev_samp(debit) AS std_dev_debit,
       avg(credit) AS average_credit, median(credit::DOUBLE) AS median_credit,
       max(credit) AS max_credit, min(credit) AS min_credit, stddev_samp(credit) AS std_dev_credit
FROM ledger_entries
HAVING count(*) > 0
