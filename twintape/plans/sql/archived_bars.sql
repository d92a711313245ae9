-- The newest copy of each archived bar.
SELECT * EXCLUDE (page_no, bar_id) FROM archived_bar_copies
QUALIFY row_number() OVER (PARTITION BY venue, key_name, ts ORDER BY page_no DESC, bar_id DESC) = 1
