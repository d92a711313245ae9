-- The groups of pairs that correlations of 0.8 or more connect.
WITH RECURSIVE reachable AS (
    SELECT key_name, key_name AS member FROM session_daily_candles
    UNION
    SELECT r.key_name, c.other_key_name
    FROM reachable r JOIN return_correlations c ON c.key_name = r.member AND c.correlation >= 0.8
)
SELECT key_name, min(member) AS group_key, count(*) AS group_size FROM reachable GROUP BY key_name
