, log AS (SELECT request_id, count(*) - 1 AS retries FROM search_requests GROUP BY request_id),
once AS (SELECT DISTINCT ON (request_id) request_id, framework, sent_at FROM search_requests),
requests AS (
  SELECT op, framework, CAST(hour(sent_at) AS INTEGER) AS hour, reason, retries
  FROM checked_requests JOIN log USING (request_id) JOIN once USING (request_id)
)
SELECT concat_ws(',', CASE WHEN grouping(op) = 0 THEN 'op' END, CASE WHEN grouping(framework) = 0 THEN 'framework' END,
                 CASE WHEN grouping(hour) = 0 THEN 'hour' END) AS grouped_by,
       op, framework, hour, count(*) AS requests, count(reason) AS invalid, CAST(sum(retries) AS BIGINT) AS retries
FROM requests GROUP BY CUBE (op, framework, hour)
