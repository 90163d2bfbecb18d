-- uses: parse_dates
WITH readings AS (
    SELECT
        transaction_id,
        load_timestamp::DATE AS loaded_on,
        parsed_date AS day_first,
        trim(transaction_date, ' ') AS t,
        try(make_date(nullif(t[7:10]::INT, 0), t[1:2]::INT, t[4:5]::INT)) AS month_first
    FROM customer_transactions
    JOIN parse_dates USING (transaction_id)
    WHERE layout IN ('DD-MM-YYYY', 'DD/MM/YYYY')
)
SELECT
    transaction_id, day_first, month_first,
    if(abs(day_first - loaded_on) <= abs(month_first - loaded_on), day_first, month_first) AS likely_date
FROM readings
WHERE month_first IS NOT NULL AND month_first IS DISTINCT FROM day_first
