-- uses: parse_statement_rows
WITH old AS (
  SELECT account_id, document_id, count(*) AS lines, sum(debit) AS debit, sum(credit) AS credit
  FROM ledger_entries GROUP BY ALL
), new AS (
  SELECT account_id, document_id, count(*) AS lines, sum(debit) AS debit, sum(credit) AS credit
  FROM parse_statement_rows GROUP BY ALL
)
SELECT account_id, document_id,
       CASE WHEN new.lines IS NULL THEN 'kept' WHEN old.lines IS NULL THEN 'added'
            ELSE 'replaced' END AS outcome,
       if(outcome = 'replaced', old.lines, 0) AS removed_count,
       coalesce(new.lines, old.lines) AS line_count,
       coalesce(new.debit, old.debit)::DECIMAL(28, 2) AS debit_sum,
       coalesce(new.credit, old.credit)::DECIMAL(28, 2) AS credit_sum
FROM old FULL JOIN new USING (account_id, document_id)
