-- uses: words_to_number, number_readings
SELECT amount, if(amount < 0, 'minus ', '') || reading AS reading, count(*) AS spellings, sum(occurrences)::BIGINT AS occurrences
FROM words_to_number
JOIN number_readings ON num = abs(amount)
GROUP BY ALL
