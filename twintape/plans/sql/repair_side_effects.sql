-- The issues that repaired candles still have.
WITH closes AS (
    SELECT key_name, day, lag(flagged) OVER (PARTITION BY key_name ORDER BY day) AS after_flagged_close
    FROM deviation_zscores WHERE field = 'close'
), issues AS (
    SELECT key_name, day, 'spread' AS issue FROM repair_audit JOIN closes USING (key_name, day)
    WHERE field = 'open' AND outcome <> 'unflagged' AND after_flagged_close
    UNION SELECT key_name, day, 'nulled' FROM repair_audit WHERE outcome = 'nulled'
    UNION SELECT key_name, day, 'flag_kept' FROM repair_audit WHERE outcome = 'kept'
    UNION SELECT key_name, day, 'outside_range' FROM repair_anomalies
    WHERE open_target + high_target + low_target + close_target IS NOT NULL AND NOT (
        open_target BETWEEN low_target AND high_target AND close_target BETWEEN low_target AND high_target
    )
)
SELECT key_name, day, issue, open_target, high_target, low_target, close_target
FROM issues JOIN repair_anomalies USING (key_name, day)
