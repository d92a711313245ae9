-- The table once all trade pages have arrived.
SELECT * FROM scan_trade_pages
