-- The correlation of the anchor's daily returns for all pairs that share 180 days of them.
WITH moves AS (
    SELECT c.key_name, c.day, ln(c.close / p.close) AS move
    FROM session_daily_candles c
    JOIN session_daily_candles p ON p.key_name = c.key_name AND p.day = c.day - 1
    WHERE c.close > 0 AND p.close > 0
)
SELECT x.key_name, y.key_name AS other_key_name, count(*) AS common_days, corr(x.move, y.move) AS correlation
FROM moves x JOIN moves y ON x.day = y.day AND x.key_name <> y.key_name
GROUP BY ALL HAVING count(*) >= 180 AND min(x.move) < max(x.move) AND min(y.move) < max(y.move)
