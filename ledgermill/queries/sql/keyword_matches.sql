-- Every pair of a ledger row and a category keyword that matches it.
-- uses: described_entries, category_keywords
SELECT txn_id, debit, priority, label, setting_name, keyword
FROM described_entries
JOIN category_keywords
  ON if(setting_name = 'EMI_LIST', starts_with(text, keyword), contains(text, keyword))
