-- Each venue's symbols in its latest snapshot.
SELECT venue, symbol, key_name FROM scan_catalogues
QUALIFY snapshot_day = max(snapshot_day) OVER (PARTITION BY venue)
