, spread AS (SELECT term, count(*) AS df FROM frequencies GROUP BY term),
weighted AS (
  SELECT doc, term, round(tf * ln((SELECT count(DISTINCT doc) FROM frequencies) / df), 6) AS weight
  FROM frequencies JOIN spread USING (term)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc ORDER BY weight DESC, term) AS rank FROM weighted WHERE weight > 0
)
SELECT doc, CAST(rank AS INTEGER) AS rank, term, weight FROM ranked WHERE rank <= 10
