SELECT CAST(row_number() OVER (ORDER BY score DESC, doc) AS INTEGER) AS rank, doc, score FROM scores ORDER BY score DESC, doc LIMIT 20
