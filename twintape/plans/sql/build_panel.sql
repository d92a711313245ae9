-- The three drawn pairs' repaired candles side by side.
WITH drawn AS (SELECT draw_no, r.* FROM repair_anomalies r JOIN sample_eligible_pairs USING (key_name))
SELECT *
FROM (SELECT day, COLUMNS('^(key_name|.*_anchor|.*_target)$') AS '\1_1' FROM drawn WHERE draw_no = 1)
JOIN (SELECT day, COLUMNS('^(key_name|.*_anchor|.*_target)$') AS '\1_2' FROM drawn WHERE draw_no = 2)
    USING (day)
JOIN (SELECT day, COLUMNS('^(key_name|.*_anchor|.*_target)$') AS '\1_3' FROM drawn WHERE draw_no = 3)
    USING (day)
