-- Every category keyword with its label and the label's priority.
-- uses: load_keyword_rules
SELECT priority, label, setting_name, keyword
FROM (VALUES
  (1, 'FOOD_DELIVERY', 'FOOD_DELIVERY'),
  (2, 'GROCERY', 'GROCERY'),
  (3, 'SHOPPING', 'SHOPPING'),
  (4, 'TRANSPORT', 'TRANSPORT'),
  (5, 'HEALTHCARE', 'HEALTHCARE'),
  (6, 'RESTAURANTS', 'RESTAURANTS'),
  (7, 'FRUITS_VEGETABLES', 'FRUITS_VEGETABLES_FISH'),
  (8, 'INTEREST_INCOME', 'INTEREST_INCOME'),
  (9, 'RENT', 'RENT'),
  (11, 'RECHARGE', 'CARRIER_LIST'),
  (12, 'LOAN_PAYMENT', 'EMI_LIST'),
  (12, 'LOAN_PAYMENT', 'SPECIAL_EMI'),
  (13, 'CREDIT_CARD_PAYMENT', 'CREDIT_CARD_PAYMENT'),
  (14, 'SUBSCRIPTION_SERVICES', 'SUBSCRIPTION_SERVICES'),
  (15, 'UTILITY_BILLS', 'UTILITY_BILLS'),
  (16, 'FOODS_DRINKS', 'FOODS_DRINKS'),
  (17, 'ENTERTAINMENT', 'ENTERTAINMENT'),
  (18, 'EDUCATION', 'EDUCATION'),
  (19, 'PERSONAL', 'PERSONAL_TYPE')
) labels (priority, label, setting_name)
JOIN load_keyword_rules USING (setting_name)
UNION
SELECT 10, 'SALARY', 'SALARY', 'SALARY'
