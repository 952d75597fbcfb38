"""Test that results are unchanged when shuffle output is lost mid-job, as happens whenever an executor is lost."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import corpus_pipeline
from caselake.llm import queries
from caselake.llm.chat import START, format_conversations
from tests.llm.support import to_multiset


def _rounded_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores, rounded because floating-point sums depend on summation order."""
    return queries.toxicity_scores(spark, data_dir).withColumn(
        "score", F.round("score", 6)
    )


def _formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    turns_df = queries.read_table(spark, data_dir, "conversations")
    events_df = turns_df.withColumns(
        {"seq": F.col("turn"), "message_id": F.col("turn"), "kind": F.lit(START)}
    )
    return format_conversations(events_df).withColumn(
        "loss_spans", F.to_json("loss_spans")
    )


# The pipeline also covers the quality rules and decontamination.
QUERIES = [
    _formatted_chats,
    _rounded_toxicity,
    queries.url_verdicts,
    queries.shard_assignments,
    queries.source_mix,
    queries.near_duplicate_classes,
    queries.repeated_passages,
    corpus_pipeline.run,
]


@contextmanager
def _simulate_shuffle_loss(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle output once per job. Yields the IDs of the stages observed being retried."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = Event()
    affected_jobs = set()
    retried_stages = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            retried_stages.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )
            if new_jobs := set(status_tracker.getActiveJobsIds()) - affected_jobs:
                affected_jobs.update(new_jobs)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stages
        finally:
            stop_event.set()
    future.result()


@pytest.fixture(scope="module")
def corpus(sample_data, tmp_path_factory) -> str:
    """Write the sample corpus as multiple files with duplicate rows, which a stage retry may reorder."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("labels", "benchmark", "pages", "conversations"):
        pq.write_table(
            pq.read_table(f"{sample_data}/{name}.parquet"),
            corpus_dir / f"{name}.parquet",
        )
    docs = pq.read_table(f"{sample_data}/documents.parquet")
    docs = pa.concat_tables([docs, docs[:100]])
    pq.write_to_dataset(
        docs,
        corpus_dir / "documents.parquet",
        max_rows_per_file=400,
        row_group_size=400,
    )
    return str(corpus_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_shuffle_loss(spark, corpus, query):
    expected = to_multiset(query(spark, corpus))
    with _simulate_shuffle_loss(spark) as retried_stages:
        actual = to_multiset(query(spark, corpus))
    assert retried_stages
    assert actual == expected
