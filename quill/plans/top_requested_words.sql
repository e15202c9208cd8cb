SELECT CAST(row_number() OVER (ORDER BY requests DESC, word) AS INTEGER) AS rank, word, requests FROM (SELECT lower(trim(data)) AS word, CAST(count(*) AS BIGINT) AS requests FROM checked_requests WHERE reason IS NULL AND op = 'searchWord' GROUP BY 1) ORDER BY requests DESC, word LIMIT 50
