-- uses: cleaned_sales
SELECT transaction_id, customer_id, product_id, customer_location_id, transaction_date, quantity, price, tax
FROM cleaned_sales
