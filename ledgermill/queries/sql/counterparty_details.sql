-- uses: upi_details, transfer_details, atm_details, cheque_details
SELECT *
FROM (SELECT txn_id FROM ledger_entries)
LEFT JOIN (
  SELECT 'upi' AS details_kind, * FROM upi_details
  UNION ALL BY NAME
  SELECT 'transfer' AS details_kind, * FROM transfer_details
  UNION ALL BY NAME
  SELECT 'atm' AS details_kind, 'ATM' AS details_source, * EXCLUDE (is_complete)
  FROM atm_details WHERE is_complete
  UNION ALL BY NAME
  SELECT 'cheque' AS details_kind, 'CHEQUE' AS details_source, * FROM cheque_details
) USING (txn_id)
