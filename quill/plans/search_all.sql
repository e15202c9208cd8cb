-- recursive
, matched AS (
  SELECT DISTINCT term FROM postings WHERE regexp_full_match(term, 'that') OR regexp_full_match(term, 'wi[a-z]*')
),
numbered_terms AS (SELECT term, row_number() OVER (ORDER BY term) AS k FROM matched),
line_positions AS (
  SELECT p.doc, p.line_no, t.k, p.pos FROM postings p JOIN numbered_terms t USING (term)
),
full_lines AS (
  SELECT doc, line_no FROM line_positions GROUP BY doc, line_no
  HAVING count(DISTINCT k) = (SELECT count(*) FROM matched)
),
combos(doc, line_no, k, positions) AS (
  SELECT lp.doc, lp.line_no, lp.k, [lp.pos] FROM line_positions lp JOIN full_lines USING (doc, line_no) WHERE lp.k = 1
  UNION ALL
  SELECT c.doc, c.line_no, lp.k, list_append(c.positions, lp.pos)
  FROM combos c JOIN line_positions lp ON lp.doc = c.doc AND lp.line_no = c.line_no AND lp.k = c.k + 1
)
SELECT doc, line_no, positions FROM combos WHERE k = (SELECT count(*) FROM matched)
