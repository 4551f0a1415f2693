-- The distinct edits that name one of the categories.
SELECT DISTINCT edit_id, txn_id, edited_at,
       upper(regexp_replace(new_category, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS label
FROM category_edits
WHERE label IN ('FOOD_DELIVERY', 'GROCERY', 'SHOPPING', 'TRANSPORT', 'HEALTHCARE', 'RESTAURANTS',
                'FRUITS_VEGETABLES', 'INTEREST_INCOME', 'RENT', 'SALARY', 'RECHARGE',
                'LOAN_PAYMENT', 'CREDIT_CARD_PAYMENT', 'SUBSCRIPTION_SERVICES', 'UTILITY_BILLS',
                'FOODS_DRINKS', 'ENTERTAINMENT', 'EDUCATION', 'PERSONAL', 'OTHER')
