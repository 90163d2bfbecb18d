-- uses: months = sales_monthly_unknown_date(landing_upsert)
SELECT * FROM months WHERE year IS NOT NULL
