, merged_postings AS (
  SELECT doc, line_no, CAST(i AS INTEGER) AS pos, t AS term
  FROM (SELECT doc, line_no, unnest(ts) AS t, unnest(range(1, len(ts) + 1)) AS i
        FROM (SELECT doc, line_no, regexp_extract_all(line_text, '[^\[\]\\/+*\-_.,:;!?()<>"{} \t\n\r]+') AS ts
              FROM (SELECT doc, CAST(i AS INTEGER) AS line_no, lower(replace(l, chr(304), 'i' || chr(775))) AS line_text
                    FROM (SELECT doc, unnest(ls) AS l, unnest(range(1, len(ls) + 1)) AS i
                          FROM (SELECT doc, regexp_extract_all(text, '[^\n]+') AS ls FROM merged_corpus)))))
  WHERE length(t) >= 3 AND substr(t, 1, 1) BETWEEN 'a' AND 'z'
)
SELECT term, doc, list(struct_pack(line_no := line_no, pos := pos) ORDER BY line_no, pos) AS hits
FROM merged_postings GROUP BY term, doc
