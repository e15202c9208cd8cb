, lengths AS (SELECT doc, sum(tf) AS len FROM frequencies GROUP BY doc),
totals AS (SELECT count(*) AS n, avg(len) AS average FROM lengths),
spread AS (SELECT term, count(*) AS df FROM frequencies WHERE term IN ('too', 'say', 'yes') GROUP BY term),
scored AS (
  SELECT doc, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / average))), 6) AS score
  FROM frequencies JOIN spread USING (term) JOIN lengths USING (doc), totals GROUP BY doc
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, doc) AS INTEGER) AS rank, doc, score
FROM scored ORDER BY rank LIMIT 10
