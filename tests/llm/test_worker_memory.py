"""Tests for peak Python worker memory usage and memory retained between tasks."""

import mmap
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from twintape.llm.language import _build_transition_table
from twintape.llm.text import map_texts
from twintape.session import setting

from tests.llm.corpus import make_documents_df


def test_worker_releases_freed_memory_between_batches():
    retained_arrays = []

    def get_rss_mb():
        return (
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20
        )

    def fragment_heap(texts):
        rss_before = get_rss_mb()
        retained_arrays.extend(
            [np.ones(1 << 16, np.uint8) for _ in range(2000)][::-100]
        )
        return pa.array([[rss_before, get_rss_mb()]])

    docs = make_documents_df(["one", "two"]).coalesce(1)
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):
        rss_samples = docs.select(map_texts(fragment_heap, "array<bigint>")).collect()
    ((_, rss_after_first),), ((rss_before_second, _),) = rss_samples
    assert rss_before_second < rss_after_first - 80


def test_transition_table_build_peak_memory_is_under_twice_table_size():
    sample = np.random.default_rng(1).integers(ord("a"), ord("e"), 20_000, np.uint8)
    sample[:40] = np.arange(40)
    tracemalloc.start()
    try:
        _, transitions = _build_transition_table(sample)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * transitions.nbytes
