, merged_lines AS (
  SELECT doc, CAST(i AS INTEGER) AS line_no, lower(replace(l, chr(304), 'i' || chr(775))) AS line_text
  FROM (SELECT doc, unnest(ls) AS l, unnest(range(1, len(ls) + 1)) AS i
        FROM (SELECT doc, regexp_extract_all(text, '[^\n]+') AS ls FROM merged_corpus))
),
found AS (
  SELECT doc, line_no, list(pos ORDER BY pos) AS positions FROM postings
  WHERE regexp_full_match(term, 'that') OR regexp_full_match(term, 'wi[a-z]*') GROUP BY doc, line_no
)
SELECT doc, line_no, positions, line_text FROM found JOIN merged_lines USING (doc, line_no)
