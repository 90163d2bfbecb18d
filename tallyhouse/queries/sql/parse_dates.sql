-- uses: clean_strings
WITH shaped AS (
    SELECT
        transaction_id,
        transaction_date AS t,
        CASE regexp_replace(t, '[0-9]', '9', 'g')
            WHEN '9999-99-99' THEN 'YYYY-MM-DD'
            WHEN '99-99-9999' THEN 'DD-MM-YYYY'
            WHEN '99/99/9999' THEN 'DD/MM/YYYY'
            WHEN '9999/99/99' THEN 'YYYY/MM/DD'
            WHEN '99-99-99' THEN 'DD-MM-YY'
            WHEN '9999-99-99 99:99:99' THEN 'YYYY-MM-DD HH:MI:SS'
        END AS layout,
        CASE WHEN layout IS NOT NULL THEN regexp_extract_all(t, '[0-9]+')::INT[] END AS n
    FROM clean_strings
),
fields AS (
    SELECT
        *,
        CASE WHEN layout LIKE 'Y%' THEN n[1] WHEN layout <> 'DD-MM-YY' THEN n[3] ELSE n[3] + if(n[3] < 70, 2000, 1900) END AS y,
        if(layout LIKE 'Y%', n[3], n[1]) AS d,
        coalesce(n[4] < 24 AND n[5] < 60 AND n[6] < 60, true) AS time_ok,
        CASE WHEN y > 0 AND time_ok THEN try(make_date(y, n[2], d)) END AS parsed_date
    FROM shaped
)
SELECT
    transaction_id,
    layout,
    CASE WHEN t IS NULL THEN 'missing' WHEN layout IS NULL THEN 'unknown' WHEN parsed_date IS NULL THEN 'invalid' ELSE 'ok' END AS outcome,
    parsed_date
FROM fields
