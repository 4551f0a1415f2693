-- Every distinct extracted row with its typed values and its outcome.
-- uses: detect_statement_headers, load_keyword_rules
WITH bound AS (
  SELECT DISTINCT r.account_id, r.document_id, r.page_no, r.table_no, r.row_no, cells, has_layout,
         h.page_no IS NOT NULL
           AND (r.page_no, r.table_no, r.row_no) > (h.page_no, h.table_no, h.row_no) AS is_body,
         date_index, description_index, [debit_index, credit_index, balance_index] AS indexes,
         [regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
          FOR cell IN cells] AS stripped
  FROM raw_rows r
  JOIN detect_statement_headers h USING (account_id, document_id)
  JOIN identify_bank USING (account_id, document_id)
), picked AS (
  SELECT *, stripped[date_index + 1] AS date_text,
         if(len(cells) > 2, replace(stripped[description_index + 1], chr(10), ' '), '')
           AS description,
         [if(coalesce(cells[i + 1], '') = '', '0', replace(stripped[i + 1], ',', ''))
          FOR i IN indexes] AS numbers
  FROM bound
), formats AS (
  -- Only the directives %d, %m and %Y are stated here.
  SELECT list_pos, regexp_extract_all(keyword, '%.') AS directives,
         replace(regexp_replace(replace(keyword, '.', '\.'), '%[dm]', '([0-9]{1,2})', 'g'),
                 '%Y', '([0-9]{4})') AS pattern
  FROM (SELECT list_pos, keyword FROM load_keyword_rules WHERE setting_name = 'DATE_FORMAT'
        UNION ALL
        SELECT * FROM (VALUES (1, '%d/%m/%Y'), (2, '%d-%m-%Y'))
        WHERE 'DATE_FORMAT' NOT IN (SELECT setting_name FROM load_keyword_rules))
), readings AS (
  SELECT date_text, list_pos,
         list_select(string_split(regexp_replace(date_text, pattern, '\1 \2 \3'), ' '),
                     [list_position(directives, d) FOR d IN ['%Y', '%m', '%d']]) AS parts
  FROM (SELECT DISTINCT date_text FROM picked) JOIN formats ON regexp_full_match(date_text, pattern)
), days AS (
  SELECT date_text, arg_min(try_cast(array_to_string(parts, '-') AS DATE), list_pos) AS txn_date
  FROM readings WHERE parts[1] != '0000' GROUP BY date_text
), typed AS (
  SELECT *, upper(description) AS text,
         [CASE WHEN regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               THEN try_cast(n AS DECIMAL(18, 2)) END FOR n IN numbers] AS amounts
  FROM picked LEFT JOIN days USING (date_text)
)
SELECT account_id, document_id, page_no, table_no, row_no, txn_date, description,
       amounts[1] AS debit, amounts[2] AS credit, amounts[3] AS balance,
       CASE WHEN coalesce(array_to_string(stripped, ''), '') = '' THEN 'blank'
            WHEN NOT has_layout THEN 'unknown_layout'
            WHEN NOT is_body THEN 'before_header'
            WHEN txn_date IS NULL THEN 'bad_date'
            WHEN description IS NULL THEN 'bad_description'
            WHEN list_count(indexes) < 3 OR list_max(indexes) >= len(cells) THEN 'missing_column'
            WHEN list_count(amounts) < 3 THEN 'bad_amount'
            WHEN contains(text, 'ATM-') AND NOT regexp_matches(text, '^UPI/|/UPI')
             AND NOT (contains(text, '/') AND regexp_matches(text, 'NEFT|IMPS|RTGS'))
             AND len(string_split(text, '/')) < if(contains(split_part(text, '/', 1), 'AXIS'), 5, 3)
              THEN 'bad_atm'
            ELSE 'accepted' END AS outcome
FROM typed
