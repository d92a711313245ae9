-- The runs of trades that follow each other within 30 minutes.
WITH paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY venue, key_name ORDER BY tape_no) + INTERVAL 30 MINUTE AS resumes
    FROM trade_tape
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY venue, key_name ORDER BY tape_no) AS burst FROM paused
)
SELECT venue, key_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS trades,
    coalesce(sum(qty), 0) AS volume
FROM numbered GROUP BY venue, key_name, burst
