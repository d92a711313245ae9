"""Per-stage and end-to-end tests for the corpus pipeline."""

from pyspark.sql import functions as F

import corpus_pipeline
from twintape.llm.tables import read_documents
from twintape.storage.scratch import materialize

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

*FILTERS, (_, PACK) = corpus_pipeline.STAGES


def collect_doc_ids(docs):
    return {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}


def test_each_filter_drops_expected_injected_documents(spark, small):
    texts = load_sample_texts(small)
    # The injected documents are synthetic test data.
    injected_texts = [
        None,
        "1234 5678",
        f"{texts[4]} idiot moron loser scum " * 2,
        texts[0],
        f"{texts[0]} one more",
    ]
    injected_rows = [
        (5000 + n, text, "en", "planted", 0) for n, text in enumerate(injected_texts)
    ]
    docs = read_documents(spark, small).union(
        make_df(injected_rows, f"{DOCUMENTS_SCHEMA}, n_chars bigint")
    )
    for (_, stage), expected_dropped_ids in zip(
        FILTERS, [{5000, 5001}, {5002}, {5003, 5004}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, small))
        dropped_ids = collect_doc_ids(docs) - collect_doc_ids(filtered_df)
        assert {
            doc_id for doc_id in dropped_ids if doc_id >= 5000
        } == expected_dropped_ids and len(dropped_ids) < 150
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        docs = filtered_df
    pieces_df = corpus_pipeline.run(spark, small)
    assert collect_doc_ids(pieces_df) == collect_doc_ids(docs)
    assert (
        pieces_df.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("sum"))
        .filter("sum <> doc_tokens")
        .isEmpty()
    )


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, tiny):
    docs = add_conflicting_columns(
        make_df(make_edge_case_rows(), DOCUMENTS_SCHEMA),
        "score",
        "kept",
        "lang_pred",
        "ids",
    )
    for _, stage in FILTERS:
        filtered_df = stage(spark, docs, tiny)
        assert filtered_df.dtypes == docs.dtypes and set(filtered_df.collect()) <= set(
            docs.collect()
        )
    assert collect_doc_ids(PACK(spark, docs, tiny)) == collect_doc_ids(docs)
    assert all(
        stage(spark, docs.limit(0), tiny).collect() == []
        for _, stage in corpus_pipeline.STAGES
    )
