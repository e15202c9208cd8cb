, phrases AS (
  SELECT request_id, mode, pieces FROM checked_requests WHERE reason IS NULL AND op = 'searchPhrase'
),
request_terms AS (
  SELECT DISTINCT p.request_id, t.term
  FROM (SELECT request_id, unnest(pieces) AS piece FROM phrases) p
  JOIN (SELECT DISTINCT term FROM postings) t ON regexp_full_match(t.term, p.piece)
),
matched AS (SELECT request_id, count(*) AS matched_terms FROM request_terms GROUP BY request_id),
line_terms AS (
  SELECT rt.request_id, p.doc, p.line_no, p.term, count(*) AS n
  FROM request_terms rt JOIN postings p USING (term)
  GROUP BY rt.request_id, p.doc, p.line_no, p.term
),
per_line AS (
  SELECT request_id, doc, line_no, count(*) AS terms_on_line, CAST(product(n) AS BIGINT) AS combos
  FROM line_terms GROUP BY request_id, doc, line_no
)
SELECT ph.request_id, ph.mode, CAST(coalesce(m.matched_terms, 0) AS BIGINT) AS matched_terms,
       CAST(count(pl.doc) AS BIGINT) AS lines,
       CAST(coalesce(sum(CASE WHEN pl.doc IS NULL THEN 0 WHEN ph.mode = 'AND' THEN pl.combos ELSE 1 END), 0) AS BIGINT) AS result_rows
FROM phrases ph
LEFT JOIN matched m USING (request_id)
LEFT JOIN per_line pl ON pl.request_id = ph.request_id
     AND (ph.mode = 'OR' OR pl.terms_on_line = m.matched_terms)
GROUP BY ph.request_id, ph.mode, m.matched_terms
