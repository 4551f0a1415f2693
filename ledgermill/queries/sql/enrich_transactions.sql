-- uses: recurring_flags, detect_payment_method, categorize_transactions, counterparty_details
SELECT txn_id, account_id, month_year, 'Q' || quarter(txn_date) AS quarter,
       dayname(txn_date) AS day_of_week, isodow(txn_date) > 5 AS is_weekend,
       debit > 0 AS is_debit, credit > 0 AS is_credit,
       CASE WHEN if(debit > 0, debit, credit) < 100 THEN 'SMALL'
            WHEN if(debit > 0, debit, credit) < 1000 THEN 'MEDIUM'
            WHEN if(debit > 0, debit, credit) < 10000 THEN 'LARGE'
            ELSE 'VERY_LARGE' END AS amount_range,
       is_recurring, payment_method, transaction_category,
       details_kind, details_source, send_to, recipient_name
FROM described_entries
JOIN recurring_flags USING (txn_id)
JOIN detect_payment_method USING (txn_id)
JOIN categorize_transactions USING (txn_id)
JOIN counterparty_details USING (txn_id)
