-- uses: upi_details
SELECT txn_id, account_id, search_name, recipient_name, txn_date, debit, credit
FROM upi_details
JOIN ledger_entries USING (txn_id)
JOIN (VALUES ('café zulmira'), ('KIRVANO mart'), ('d''vello basket')) wanted (search_name)
  ON lower(nfc_normalize(search_name)) = lower(nfc_normalize(recipient_name))
