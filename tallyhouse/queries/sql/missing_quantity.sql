SELECT * FROM customer_transactions WHERE quantity IS NULL
