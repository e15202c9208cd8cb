, months AS (SELECT DISTINCT CAST(date_trunc('month', time) AS DATE) AS month FROM event_candidates),
latest AS (
  SELECT month, path, text, deleted,
         row_number() OVER (PARTITION BY month, path ORDER BY time DESC, source DESC, event_id DESC) AS rn
  FROM months JOIN event_candidates ON time < month + INTERVAL 1 MONTH
),
held AS (SELECT month, path, text FROM latest WHERE rn = 1 AND NOT deleted AND text IS NOT NULL),
terms AS (
  SELECT month, unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[^\[\]\\/+*\-_.,:;!?()<>"{} \t\n\r]+')) AS term
  FROM held
),
counted AS (
  SELECT month, count(*) AS hits, CAST(sum(coalesce(weight, 0)) AS BIGINT) AS score
  FROM terms LEFT JOIN weights USING (term) WHERE length(term) >= 3 AND substr(term, 1, 1) BETWEEN 'a' AND 'z' GROUP BY month
)
SELECT month, (SELECT count(*) FROM held h WHERE h.month = m.month) AS files, coalesce(hits, 0) AS hits, coalesce(score, 0) AS score
FROM months m LEFT JOIN counted USING (month)
