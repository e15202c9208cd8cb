, matched_postings AS (
  SELECT doc, line_no, term, pos FROM postings
  WHERE regexp_full_match(term, 'that') OR regexp_full_match(term, 'wi[a-z]*')
),
term_counts AS (
  SELECT doc, line_no, term, count(*) AS n FROM matched_postings GROUP BY doc, line_no, term
),
full_lines AS (
  SELECT doc, line_no, CAST(product(n) AS BIGINT) AS combinations FROM term_counts GROUP BY doc, line_no
  HAVING count(*) = (SELECT count(DISTINCT term) FROM matched_postings)
)
SELECT f.doc, f.line_no, list(p.pos ORDER BY p.pos) AS positions, f.combinations
FROM full_lines f JOIN matched_postings p USING (doc, line_no)
GROUP BY f.doc, f.line_no, f.combinations
