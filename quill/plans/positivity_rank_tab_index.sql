SELECT p.doc, CAST(sum(coalesce(w.weight, 0)) AS BIGINT) AS score FROM export_postings p LEFT JOIN weights w USING (term) WHERE p.fmt = 'tab' GROUP BY p.doc
