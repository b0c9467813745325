WITH requests AS (
    SELECT *, received_at::DATE AS request_date, count(*) OVER (PARTITION BY received_at::DATE) AS day_requests
    FROM $checked_requests)
SELECT request_date, cause, count(*) AS failed_requests, count(*) FILTER (len(causes) = 1) AS sole_cause_requests,
       day_requests, count(*) / day_requests AS failure_share, min(request_id) AS first_request_id
FROM (SELECT *, unnest(causes) AS cause FROM requests)
GROUP BY request_date, cause, day_requests
