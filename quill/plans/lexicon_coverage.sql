SELECT w.term, CAST(w.weight AS BIGINT) AS entries, CAST(count(f.doc) AS BIGINT) AS docs, CAST(coalesce(sum(f.tf), 0) AS BIGINT) AS occurrences FROM weights w LEFT JOIN frequencies f USING (term) GROUP BY w.term, w.weight
