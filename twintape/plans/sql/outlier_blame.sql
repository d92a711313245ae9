-- The venue that lies further from the neighbouring rows' median, for each flagged price.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY key_name, field ORDER BY day) AS n FROM paired_prices
), pooled AS (
    SELECT key_name, field, n, unnest([a, t]) AS price FROM numbered
), compared AS (
    SELECT f.key_name, f.day, f.field, a AS anchor_value, t AS target_value, median(price) AS baseline
    FROM numbered f JOIN deviation_zscores USING (key_name, day, field)
    LEFT JOIN pooled p
        ON p.key_name = f.key_name AND p.field = f.field AND abs(p.n - f.n) BETWEEN 1 AND 3 AND price > 0
    WHERE flagged GROUP BY ALL
)
SELECT *,
    CASE
        WHEN baseline IS NULL THEN 'unclear'
        WHEN abs(abs(anchor_value - baseline) - abs(target_value - baseline)) <= baseline / 1e6 THEN 'unclear'
        WHEN abs(anchor_value - baseline) > abs(target_value - baseline) THEN 'anchor'
        ELSE 'target'
    END AS blamed
FROM compared
