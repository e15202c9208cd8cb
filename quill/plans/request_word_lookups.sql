SELECT r.request_id, r.data AS word, CAST(count(f.doc) AS BIGINT) AS docs, CAST(coalesce(sum(f.tf), 0) AS BIGINT) AS hits FROM checked_requests r LEFT JOIN frequencies f ON f.term = r.data WHERE r.reason IS NULL AND r.op = 'searchWord' GROUP BY r.request_id, r.data
