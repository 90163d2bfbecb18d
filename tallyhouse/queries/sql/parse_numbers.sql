-- uses: clean_strings, number_readings
WITH texts AS (
    SELECT DISTINCT unnest([price, tax]) AS t FROM clean_strings
),
amounts AS (
    SELECT
        t,
        regexp_full_match(t, '[A-Za-z -]+') AS spelled,
        CASE
            WHEN spelled THEN if(t ILIKE 'minus%', -num, num)::DECIMAL(18, 4)
            WHEN NOT regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN NULL
            WHEN abs(try_cast(t AS DOUBLE)) < 0.00004 THEN 0
            WHEN abs(try_cast(t AS DOUBLE)) < 1e15 THEN try_cast(try_cast(t AS DECIMAL(38, 4)) AS DECIMAL(18, 4))
        END AS amount,
        CASE WHEN t IS NULL THEN 'missing' WHEN spelled THEN 'words' WHEN amount IS NULL THEN 'invalid' ELSE 'numeral' END AS kind
    FROM texts
    LEFT JOIN number_readings ON reading = trim(replace(replace(replace(lower(t), ' and', ''), '-', ' '), 'minus ', ''), ' ')
),
quantities AS (
    SELECT
        transaction_id,
        quantity AS raw,
        try_cast(if(abs(raw - trunc(raw)) = 0.5, 2 * round(raw / 2), round(raw)) AS INT) AS whole
    FROM customer_transactions
)
SELECT
    transaction_id,
    whole AS quantity,
    CASE WHEN raw IS NULL THEN 'missing' WHEN whole IS NULL THEN 'invalid' ELSE 'numeral' END AS quantity_kind,
    p.amount AS price,
    p.kind AS price_kind,
    x.amount AS tax,
    x.kind AS tax_kind
FROM clean_strings AS c
JOIN quantities USING (transaction_id)
JOIN amounts AS p ON p.t IS NOT DISTINCT FROM c.price
JOIN amounts AS x ON x.t IS NOT DISTINCT FROM c.tax
