SELECT date_trunc('hour', sent_at) AS window_start, op, CAST(count(DISTINCT request_id) AS BIGINT) AS requests FROM search_requests GROUP BY 1, 2
