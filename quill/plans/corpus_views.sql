-- Shared views of the corpus, the standard rules and the compact rules.
-- Lower-casing follows the full Unicode mapping, under which U+0130 becomes
-- 'i' followed by U+0307.
corpus AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS doc, text, modified_at
  FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS rn FROM text_files)
  WHERE rn = 1 AND text IS NOT NULL
),
lines AS (
  SELECT path, doc, CAST(i AS INTEGER) AS line_no, lower(replace(l, chr(304), 'i' || chr(775))) AS line_text
  FROM (SELECT path, doc, unnest(ls) AS l, unnest(range(1, len(ls) + 1)) AS i
        FROM (SELECT path, doc, regexp_extract_all(text, '[^\n]+') AS ls FROM corpus))
),
tokens AS (
  SELECT path, doc, line_no, CAST(i AS INTEGER) AS pos, t AS token
  FROM (SELECT path, doc, line_no, unnest(ts) AS t, unnest(range(1, len(ts) + 1)) AS i
        FROM (SELECT path, doc, line_no,
                     regexp_extract_all(line_text, '[^\[\]\\/+*\-_.,:;!?()<>"{} \t\n\r]+') AS ts
              FROM lines))
),
postings AS (
  SELECT path, doc, line_no, pos, token AS term FROM tokens
  WHERE length(token) >= 3 AND substr(token, 1, 1) BETWEEN 'a' AND 'z'
),
std_index AS (
  SELECT term, doc, list(struct_pack(line_no := line_no, pos := pos) ORDER BY line_no, pos) AS hits
  FROM postings GROUP BY term, doc
),
compact_postings AS (
  SELECT path, doc, 0 AS line_no, CAST(i AS INTEGER) AS pos, t AS term
  FROM (SELECT path, doc, unnest(ts) AS t, unnest(range(0, len(ts))) AS i
        FROM (SELECT path, doc,
                     list_filter(regexp_extract_all(l, '[^\[\]\\/+*\-_.,:;!?()<>"{}&#~@$%^| \t\n\r]+'),
                                 lambda x: substr(x, 1, 1) BETWEEN 'a' AND 'z') AS ts
              FROM (SELECT path, doc, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[^\r\n]+')) AS l FROM corpus)))
),
compact_index AS (
  SELECT term, doc, list(struct_pack(line_no := line_no, pos := pos) ORDER BY pos) AS hits
  FROM compact_postings GROUP BY term, doc
),
lexicon AS (
  SELECT line_no, split(body, ',')[1] AS entry_id, split(body, ',')[2] AS term
  FROM (SELECT line_no, regexp_replace(line, ',+$', '') AS body FROM lexicon_lines)
  WHERE strpos(body, ',') > 0
),
weights AS (SELECT term, count(*) AS weight FROM lexicon GROUP BY term),
frequencies AS (SELECT term, doc, CAST(count(*) AS INTEGER) AS tf FROM postings GROUP BY term, doc),
scores AS (
  SELECT f.doc, CAST(sum(f.tf * coalesce(w.weight, 0)) AS BIGINT) AS score
  FROM frequencies f LEFT JOIN weights w USING (term) GROUP BY f.doc
),
records AS (
  SELECT DISTINCT ON (path, line_offset) path, regexp_extract(path, '[^/]*$') AS doc, line_offset, line
  FROM text_lines
),
numbered_records AS (
  SELECT path, doc, line_offset, line,
         CAST(row_number() OVER (PARTITION BY path ORDER BY line_offset) AS INTEGER) AS line_no
  FROM records WHERE line <> ''
),
record_postings AS (
  SELECT path, doc, line_offset, line_no, CAST(i AS INTEGER) AS pos, t AS term
  FROM (SELECT path, doc, line_offset, line_no, unnest(ts) AS t, unnest(range(1, len(ts) + 1)) AS i
        FROM (SELECT path, doc, line_offset, line_no,
                     regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))),
                                        '[^\[\]\\/+*\-_.,:;!?()<>"{} \t\n\r]+') AS ts
              FROM numbered_records))
  WHERE length(t) >= 3 AND substr(t, 1, 1) BETWEEN 'a' AND 'z'
),
compact_record_postings AS (
  SELECT path, doc, 0 AS line_no, CAST(i AS INTEGER) AS pos, t AS term
  FROM (SELECT path, doc, unnest(ts) AS t, unnest(range(0, len(ts))) AS i
        FROM (SELECT path, doc,
                     list_filter(regexp_extract_all(l, '[^\[\]\\/+*\-_.,:;!?()<>"{}&#~@$%^| \t\n\r]+'),
                                 lambda x: substr(x, 1, 1) BETWEEN 'a' AND 'z') AS ts
              FROM (SELECT path, doc, unnest(regexp_extract_all(lower(replace(line, chr(304), 'i' || chr(775))), '[^\r\n]+')) AS l
                    FROM records)))
),
tuple_groups AS (
  SELECT substr(line, 2, strpos(line, ',') - 2) AS term,
         unnest(string_split(substr(line, strpos(line, ',') + 1, length(line) - strpos(line, ',') - 1), ' ')) AS g
  FROM index_tuple_lines
),
tab_groups AS (
  SELECT split_part(line, chr(9), 1) AS term,
         unnest(string_split(rtrim(substr(line, strpos(line, chr(9)) + 2, length(line) - strpos(line, chr(9)) - 2), ' '), ' ')) AS g
  FROM index_tab_lines WHERE strpos(line, chr(9)) > 0 AND line NOT LIKE '%' || chr(9) || '()'
),
export_hits AS (
  SELECT 'tuple' AS fmt, term, split_part(g, ':', 1) AS doc,
         unnest(regexp_extract_all(substr(g, strpos(g, ':') + 1), '[0-9]+#[0-9]+;')) AS h
  FROM tuple_groups
  UNION ALL
  SELECT 'tab' AS fmt, term, split_part(g, ':', 1) AS doc,
         unnest(regexp_extract_all(substr(g, strpos(g, ':') + 1), '[0-9]+#[0-9]+;')) AS h
  FROM tab_groups
),
export_postings AS (
  SELECT fmt, term, doc, CAST(split_part(h, '#', 1) AS INTEGER) AS line_no,
         CAST(regexp_extract(h, '#([0-9]+);', 1) AS INTEGER) AS pos
  FROM export_hits
),
export_index AS (
  SELECT fmt, term, doc, list(struct_pack(line_no := line_no, pos := pos) ORDER BY line_no, pos) AS hits
  FROM export_postings GROUP BY fmt, term, doc
),
request_parts AS (
  SELECT request_id, op, data, split_part(data, ' ', 1) AS mode,
         CASE WHEN strpos(data, ' ') > 0
              THEN list_filter(string_split(substr(data, strpos(data, ' ') + 1), ' '), lambda p: p <> '')
              ELSE [] END AS pieces
  FROM (SELECT DISTINCT ON (request_id) * FROM search_requests)
),
checked_requests AS (
  SELECT request_id, op, data, mode, pieces,
         CASE WHEN op IS NULL OR op NOT IN ('buildIndex', 'searchWord', 'searchPhrase', 'positivityRank') THEN 'bad_op'
              WHEN op = 'searchWord' AND (data IS NULL OR NOT regexp_matches(data, '[^ ]')) THEN 'no_query'
              WHEN op = 'searchPhrase' AND (data IS NULL OR mode NOT IN ('AND', 'OR')) THEN 'bad_mode'
              WHEN op = 'searchPhrase' AND len(pieces) = 0 THEN 'no_query'
              WHEN op = 'searchPhrase'
                   AND NOT list_bool_and(list_transform(pieces, lambda p: try(regexp_matches('', p)) IS NOT NULL))
                   THEN 'bad_pattern'
         END AS reason
  FROM request_parts
),
event_candidates AS (
  SELECT path, text, modified_at AS time, 0 AS source, -1 AS event_id, false AS deleted FROM text_files
  UNION ALL
  SELECT path, CASE WHEN event_type = 'deleted' THEN NULL ELSE text END, event_time, 1, event_id,
         event_type = 'deleted'
  FROM file_events
  WHERE (event_type IN ('created', 'modified') AND text IS NOT NULL) OR event_type = 'deleted'
),
merged_corpus AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS doc, text, time AS updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY time DESC, source DESC, event_id DESC) AS rn
        FROM event_candidates)
  WHERE rn = 1 AND NOT deleted AND text IS NOT NULL
)
