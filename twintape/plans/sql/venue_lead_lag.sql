-- How the anchor's ten-second returns correlate with the target's, up to a minute earlier or later.
WITH prices AS (
    SELECT venue, key_name, time_bucket(INTERVAL 10 SECOND, ts) AS start, last(price ORDER BY ts, trade_id) AS price
    FROM trade_tape ANTI JOIN off_market_trades USING (venue, key_name, trade_id)
    WHERE price > 0 AND qty > 0 GROUP BY ALL
), moves AS (
    SELECT p.venue, p.key_name, p.start, ln(p.price / e.price) AS move
    FROM prices p JOIN prices e ON e.venue = p.venue AND e.key_name = p.key_name AND e.start = p.start - INTERVAL 10 SECOND
), leading_moves AS (SELECT *, unnest(range(-60, 61, 10))::INTEGER AS lag_seconds FROM moves WHERE venue = 'anchor')
SELECT a.key_name, lag_seconds, count(*) AS n,
    CASE WHEN n >= 30 AND count(DISTINCT a.move) > 1 AND count(DISTINCT t.move) > 1 THEN round(corr(a.move, t.move), 9) END
        AS correlation
FROM leading_moves a
JOIN moves t ON t.venue = 'target' AND t.key_name = a.key_name AND t.start = a.start + to_seconds(lag_seconds)
GROUP BY a.key_name, lag_seconds
