-- Ledger rows with the upper-cased description, its fields and its kind.
SELECT *, strftime(txn_date, '%Y-%m') AS month_year,
       upper(replace(description, 'ß', 'SS')) AS text,
       string_split(text || '//////', '/') AS fields,
       [regexp_replace(field, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        FOR field IN fields[:6]] AS stripped,
       CASE WHEN regexp_matches(text, '^UPI/|/UPI') THEN 'upi'
            WHEN contains(text, '/') AND regexp_matches(text, 'NEFT|IMPS|RTGS') THEN 'transfer'
            WHEN contains(text, 'ATM-') THEN 'atm'
            WHEN regexp_matches(text, 'CHQ|CHEQUE') THEN 'cheque' END AS kind
FROM ledger_entries
