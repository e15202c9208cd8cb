, topic AS (
  SELECT DISTINCT doc, line_no FROM postings
  WHERE regexp_full_match(term, 'that') OR regexp_full_match(term, 'wi[a-z]*')
)
SELECT doc, count(DISTINCT line_no) AS lines, CAST(sum(coalesce(weight, 0)) AS BIGINT) AS score
FROM topic JOIN postings USING (doc, line_no) LEFT JOIN weights USING (term) GROUP BY doc
