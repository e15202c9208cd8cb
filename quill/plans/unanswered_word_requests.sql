, found AS (SELECT term FROM frequencies GROUP BY term),
vain AS (
  SELECT data AS word, count(*) AS requests FROM checked_requests
  WHERE reason IS NULL AND op = 'searchWord' AND data NOT IN (SELECT term FROM found) GROUP BY data
)
SELECT word, requests, (SELECT count(*) FROM compact_index WHERE term = lower(replace(word, chr(304), 'i' || chr(775)))) AS compact_docs
FROM vain
