"""Streaming jobs that update tables incrementally as files arrive.

Records may be duplicated, revised or a week late, and none may be dropped, so there are no watermarks.
Spark's state store would then have to retain every key indefinitely, so these jobs keep their state in
Parquet tables instead. Each table is partitioned by its lookup keys, so a micro-batch reads only the
affected days or pair buckets. Every step is idempotent, so a batch that Spark replays after a restart
neither loses nor duplicates rows.
"""

from twintape.streaming.candles import stream_repaired_candles, stream_session_candles
from twintape.streaming.ingest import stream_candle_ingest, stream_trade_ingest
from twintape.streaming.trades import (
    stream_latest_trades,
    stream_trade_candles,
    stream_trading_bursts,
    stream_venue_deviation,
)

__all__ = [
    "stream_candle_ingest",
    "stream_latest_trades",
    "stream_repaired_candles",
    "stream_session_candles",
    "stream_trade_candles",
    "stream_trade_ingest",
    "stream_trading_bursts",
    "stream_venue_deviation",
]
