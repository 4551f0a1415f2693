-- uses: request_matches, enrich_transactions, document_banks
WITH found AS (
  SELECT request_id, m.account_id, if(measure_name = 'turnover', debit + credit, debit) AS amount,
         unnest(map_entries(MAP {
           'category': category, 'bank_name': bank_name, 'month_year': month_year,
           'quarter': quarter, 'day_of_week': day_of_week, 'is_weekend': is_weekend::TEXT,
           'is_debit': is_debit::TEXT, 'is_credit': is_credit::TEXT, 'amount_range': amount_range,
           'is_recurring': is_recurring::TEXT, 'payment_method': payment_method,
           'details_source': e.details_source, 'send_to': e.send_to,
           'recipient_name': e.recipient_name, 'recipient_bank': c.recipient_bank})) AS field
  FROM request_matches m
  JOIN enrich_transactions e USING (txn_id)
  JOIN counterparty_details c USING (txn_id)
  JOIN document_banks USING (document_id)
  WHERE request_kind IN ('find', 'aggregate')
    AND coalesce(measure_name, 'debit') IN ('debit', 'turnover')
)
SELECT request_id, field.key AS field_name, coalesce(field.value, '(none)') AS field_value,
       account_id, count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       avg(amount) AS average_amount
FROM found
GROUP BY ALL
