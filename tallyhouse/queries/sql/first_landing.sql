-- uses: loaded = csv_landing_load(empty_landing)
SELECT * FROM loaded
