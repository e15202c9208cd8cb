, merged_lines AS (
  SELECT path, doc, CAST(i AS INTEGER) AS line_no, lower(replace(l, chr(304), 'i' || chr(775))) AS line_text
  FROM (SELECT path, doc, unnest(ls) AS l, unnest(range(1, len(ls) + 1)) AS i
        FROM (SELECT path, doc, regexp_extract_all(text, '[^\n]+') AS ls FROM merged_corpus))
),
merged_postings AS (
  SELECT path, doc, line_no, CAST(i AS INTEGER) AS pos, t AS term
  FROM (SELECT path, doc, line_no, unnest(ts) AS t, unnest(range(1, len(ts) + 1)) AS i
        FROM (SELECT path, doc, line_no,
                     regexp_extract_all(line_text, '[^\[\]\\/+*\-_.,:;!?()<>"{} \t\n\r]+') AS ts
              FROM merged_lines))
  WHERE length(t) >= 3 AND substr(t, 1, 1) BETWEEN 'a' AND 'z'
),
stored AS (SELECT doc, count(*) AS hits, list({t: term, l: line_no, p: pos} ORDER BY term, line_no, pos) AS content FROM postings GROUP BY doc),
present AS (SELECT doc, count(*) AS hits, list({t: term, l: line_no, p: pos} ORDER BY term, line_no, pos) AS content FROM merged_postings GROUP BY doc)
SELECT doc, CASE WHEN s.hits IS NULL THEN 'missing' WHEN c.hits IS NULL THEN 'orphaned' ELSE 'outdated' END AS status,
       coalesce(s.hits, 0) AS stored_hits, coalesce(c.hits, 0) AS current_hits
FROM stored s FULL JOIN present c USING (doc) WHERE s.content IS DISTINCT FROM c.content
