"""Tests that operators that shuffle return the same rows after losing shuffle files, as happens on executor loss.

All documents, pages and conversation turns are synthetic.
"""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from tests.llm.corpora import documents, apply_random_edits, random_text
from tests.support import collect_sorted
from windsift.llm import queries

PASSAGE = random_text(90, 99)
TEXTS = [
    *(random_text(120, seed) for seed in range(40)),
    *(apply_random_edits(random_text(200, 50), 1, seed) for seed in range(20)),
    *(
        f"{random_text(60, seed)} {PASSAGE} {random_text(60, -seed)}"
        for seed in range(60, 70)
    ),
    *[random_text(100, 80)] * 30,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, TEXTS)
    pages_df = docs_df.selectExpr(
        "doc_id AS page_id",
        "concat('https://example.org/', doc_id) AS url",
        "text AS html",
    )
    turns_df = docs_df.selectExpr(
        "doc_id div 5 AS conv_id",
        "doc_id AS turn",
        "string(doc_id % 3) AS role",
        "text",
    )
    benchmark_df = docs_df.selectExpr("doc_id AS item_id", "left(text, 60) AS text")
    docs_df = docs_df.selectExpr("*", "'en' AS lang")
    for table_name, df in {
        "documents": docs_df,
        "pages": pages_df,
        "conversations": turns_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(f"{corpus_dir}/{table_name}.parquet")
    return str(corpus_dir)


@contextmanager
def losing_shuffle_files(spark):
    """Unregister all shuffle output whenever new stages are running. Yields the IDs of the affected stages."""
    sc = spark.sparkContext
    affected_stages = set()
    stop_event = Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    executor_id = sc._jsc.sc().env().executorId()

    def drop_shuffle_outputs():
        while not stop_event.wait(0.005):
            active_stages = set(sc.statusTracker().getActiveStageIds())
            # Disrupt each stage only once: Spark aborts a stage after several consecutive fetch failures.
            if active_stages and active_stages.isdisjoint(affected_stages):
                affected_stages.update(active_stages)
                map_output_tracker.removeOutputsOnExecutor(executor_id)

    thread = Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield affected_stages
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.near_duplicate_classes,
        queries.chat_perspectives,
        queries.document_shards,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.repeated_lines,
        queries.benchmark_matches,
        queries.strongest_phrases,
    ],
)
def test_shuffle_file_loss_does_not_change_results(spark, conf, folder, query):
    expected = collect_sorted(query(spark, folder))
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    with losing_shuffle_files(spark) as affected_stages:
        assert collect_sorted(query(spark, folder)) == expected
    assert affected_stages and expected
