SELECT request_id, op, reason IS NULL AS valid, reason FROM checked_requests
