-- Each venue's turnover per quote asset, by month and in total.
SELECT quote AS quote_asset, coalesce(strftime(day, '%Y-%m'), 'all') AS month,
    count(DISTINCT key_name) AS pairs,
    sum(close_anchor * volume_anchor) AS turnover_anchor, sum(close_target * volume_target) AS turnover_target,
    turnover_target / nullif(turnover_anchor + turnover_target, 0) AS target_share
FROM align_venues JOIN shared_markets USING (key_name)
WHERE close_anchor > 0 AND close_target > 0 AND volume_anchor >= 0 AND volume_target >= 0
GROUP BY GROUPING SETS ((quote, strftime(day, '%Y-%m')), (quote))
