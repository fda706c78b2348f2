SELECT * FROM staged_discounts
