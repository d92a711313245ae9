-- The trades of both venues' pages in common form.
SELECT venue, key_name, trade_id, ts, price, qty,
    CASE
        WHEN venue = 'anchor' THEN CASE is_buyer_maker WHEN true THEN 'sell' WHEN false THEN 'buy' END
        WHEN lower(side) IN ('buy', 'sell') THEN lower(side)
    END AS side
FROM paged_trades
