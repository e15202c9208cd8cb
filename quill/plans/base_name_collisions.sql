SELECT doc, list(path ORDER BY path) AS paths, CAST(count(*) AS BIGINT) AS n_paths FROM corpus GROUP BY doc HAVING count(*) >= 2
