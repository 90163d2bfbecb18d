-- uses: landing_upsert
SELECT * FROM landing_upsert
