SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term) AS INTEGER) AS rank, term, occurrences, df FROM (SELECT term, CAST(sum(tf) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS df FROM frequencies GROUP BY term) ORDER BY occurrences DESC, term LIMIT 100
