-- Whether each ledger row has a keyword of a recurring payment.
-- uses: described_entries, load_keyword_rules
SELECT txn_id, count(keyword) > 0 AS is_recurring
FROM described_entries
LEFT JOIN (SELECT keyword FROM load_keyword_rules WHERE setting_name = 'RECURRING_PAYMENTS')
  ON contains(text, keyword)
GROUP BY txn_id
