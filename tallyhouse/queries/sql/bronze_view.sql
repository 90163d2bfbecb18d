SELECT * FROM customer_transactions
