SELECT c.doc, CAST(count(DISTINCT c.path) AS BIGINT) AS files, CAST(coalesce((SELECT count(*) FROM lines l WHERE l.doc = c.doc), 0) AS BIGINT) AS lines, CAST(coalesce((SELECT count(*) FROM tokens t WHERE t.doc = c.doc), 0) AS BIGINT) AS tokens, CAST(coalesce((SELECT count(*) FROM postings p WHERE p.doc = c.doc), 0) AS BIGINT) AS postings, CAST(coalesce((SELECT count(DISTINCT term) FROM postings p WHERE p.doc = c.doc), 0) AS BIGINT) AS terms FROM corpus c GROUP BY c.doc
