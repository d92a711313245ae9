-- The least-squares line of the target's daily return on the anchor's.
WITH observations AS (
    SELECT key_name, a.log_return AS x, t.log_return AS y
    FROM returns_and_volatility a JOIN returns_and_volatility t USING (key_name, day)
    WHERE a.venue = 'anchor' AND t.venue = 'target' AND x IS NOT NULL AND y IS NOT NULL
)
SELECT key_name, count(x) AS n,
    CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS slope,
    avg(y) - slope * avg(x) AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ^ 2 END AS r_squared
FROM (SELECT DISTINCT key_name FROM repair_anomalies) LEFT JOIN observations USING (key_name)
GROUP BY key_name
