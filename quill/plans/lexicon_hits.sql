SELECT f.term, f.doc, CAST(f.tf * coalesce(w.weight, 0) AS BIGINT) AS n FROM frequencies f LEFT JOIN weights w USING (term)
