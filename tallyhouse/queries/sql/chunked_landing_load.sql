-- uses: csv_landing_load
SELECT * FROM csv_landing_load
