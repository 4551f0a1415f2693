-- Every pair of a request with well-formed dates and a ledger row that meets its criteria.
SELECT request_id, request_kind, group_field, measure_name, l.*
FROM search_requests r JOIN ledger_entries l USING (account_id)
WHERE regexp_full_match(coalesce(criteria.date_from, '0000-00-00'), '\d{4}-\d\d-\d\d')
  AND regexp_full_match(coalesce(criteria.date_to, '0000-00-00'), '\d{4}-\d\d-\d\d')
  AND (strftime(txn_date, '%Y-%m-%d') >= criteria.date_from) IS NOT FALSE
  AND (strftime(txn_date, '%Y-%m-%d') <= criteria.date_to) IS NOT FALSE
  AND (upper(l.category) = upper(criteria.category)) IS NOT FALSE
  AND (debit >= criteria.min_debit) IS NOT FALSE
