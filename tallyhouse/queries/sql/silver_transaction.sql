-- uses: cleaned_sales
SELECT * EXCLUDE (raw) FROM cleaned_sales
