SELECT * FROM customer_transactions WHERE false
