WITH words AS (
    SELECT
        string_split('one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen '
            || 'sixteen seventeen eighteen nineteen', ' ') AS small,
        string_split('ten twenty thirty forty fifty sixty seventy eighty ninety', ' ') AS tens
),
triples AS (
    SELECT
        n,
        nullif(concat_ws(' ', small[n // 100] || ' hundred', if(n % 100 >= 20, tens[n % 100 // 10], NULL),
            small[if(n % 100 >= 20, n % 10, n % 100)]), '') AS name
    FROM range(1000) AS r(n), words
)
SELECT high.n * 1000 + low.n AS num, if(num = 0, 'zero', concat_ws(' ', high.name || ' thousand', low.name)) AS reading
FROM triples AS high, triples AS low
WHERE high.n <= 200 AND num <= 200000
