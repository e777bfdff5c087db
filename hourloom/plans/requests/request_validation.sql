SELECT request_id, account_id, verdict FROM vetted_requests
