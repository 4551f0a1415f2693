-- uses: described_entries
SELECT txn_id,
       CASE WHEN contains(text, 'UPI') THEN 'UPI'
            WHEN contains(text, 'POS') THEN 'CARD_PAYMENT'
            WHEN contains(text, 'ATM') THEN 'ATM'
            WHEN regexp_matches(text, 'NEFT|IMPS|RTGS') THEN 'BANK_TRANSFER'
            WHEN regexp_matches(text, 'CHEQUE|CHQ') THEN 'CHEQUE'
            WHEN regexp_matches(text, 'NETBANKING|IB FUND') THEN 'ONLINE_BANKING'
            WHEN contains(text, 'CREDITCARD') THEN 'CREDIT_CARD'
            ELSE 'OTHER' END AS payment_method
FROM described_entries
