-- uses: number_readings
WITH cells AS (
    SELECT trim(unnest([price, tax]), ' ') AS phrase FROM customer_transactions
    UNION ALL
    SELECT trim(unnest([price, tax]), ' ') FROM transaction_feed
),
phrases AS (
    SELECT phrase, count(*) AS occurrences FROM cells WHERE regexp_full_match(phrase, '[A-Za-z -]+') GROUP BY phrase
)
SELECT phrase, if(phrase ILIKE 'minus%', -num, num) AS amount, occurrences
FROM phrases
LEFT JOIN number_readings ON reading = trim(replace(replace(replace(lower(phrase), ' and', ''), '-', ' '), 'minus ', ''), ' ')
