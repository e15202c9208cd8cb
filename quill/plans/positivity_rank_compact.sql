SELECT p.doc, CAST(sum(coalesce(w.weight, 0)) AS BIGINT) AS score FROM compact_postings p LEFT JOIN weights w USING (term) GROUP BY p.doc
