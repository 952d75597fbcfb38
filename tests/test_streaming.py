"""Tests for streaming jobs across micro-batches, with a failure injected between a batch's write and its commit."""

from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from caselake import Codebook
from caselake.operators import combining
from caselake.operators.cleaning import clean
from caselake.plans.silver import transform_to_silver, write_silver
from caselake.records import DELIVERY_COLUMNS, STRATUM_COLUMNS
from caselake.runtime import session_settings
from caselake.sources.csv_files import read_csv_stream
from caselake.sources.table import Table
from caselake.streaming.layers import ingest_bronze, ingest_silver
from caselake.streaming.revisions import (
    current_cases,
    track_current_cases,
    track_daily_revisions,
)
from caselake.streaming.runner import StreamSettings, read_parquet_stream
from caselake.streaming.services import track_service_counts
from tests.odd_rows import DST_GAP_TIMESTAMP, NULL_RECORD, make_revision
from tests.support import (
    CODEBOOK,
    assert_same_rows,
    to_csv_text,
    record,
    records,
    revisions,
    silver_record,
    make_silver_df,
)

DAY = timedelta(days=1)
DUPLICATE_LABEL_CODEBOOK = Codebook(
    {name: {1: "Same", 2: "Same"} for name in STRATUM_COLUMNS}
)


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def fail_after(monkeypatch):
    """Return a function that runs a stream and fails its batch after the named Table write method succeeds."""

    def run(write_method: str, start_query: Callable) -> None:
        original_write = getattr(Table, write_method)

        def write_and_fail(*args):
            original_write(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Table, write_method, write_and_fail)
            start_query().awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path, fail_after):
    """Return a function that writes each batch as a file and restarts the stream to process it.

    The last batch fails once and is replayed.
    """

    def run(batches: list, job: Callable, failing_write_method: str) -> None:
        input_dir = str(tmp_path / "inbox")

        def start_query():
            return job(read_parquet_stream(spark, input_dir, batches[0].schema))

        for batch_df in batches:
            batch_df.coalesce(1).write.mode("append").parquet(input_dir)
            if batch_df is batches[-1]:
                fail_after(failing_write_method, start_query)
            start_query().awaitTermination()

    return run


def test_bronze_ingestion_deduplicates_across_files_restarts_and_prior_loads(
    spark, lake, tmp_path, settings, fail_after
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lake.bronze().overwrite(records(spark, [record(1)]))

    def start_query():
        return ingest_bronze(
            lake,
            read_csv_stream(
                spark, str(input_dir), lake.bronze_schema, files_per_batch=1
            ),
            settings,
        )

    (input_dir / "a.csv").write_text(
        to_csv_text(
            [record(1), record(2, statefip=None), record(2, statefip=None), NULL_RECORD]
        )
    )
    (input_dir / "b.csv").write_text(to_csv_text([record(2, statefip=None), record(2)]))
    start_query().awaitTermination()
    (input_dir / "c.csv").write_text(to_csv_text([record(2), record(None)]))
    fail_after("append", start_query)
    start_query().awaitTermination()
    assert_same_rows(
        lake.bronze().read(),
        [record(1), record(2), record(2, statefip=None), record(None)],
    )


@pytest.mark.parametrize(
    "codebook", [CODEBOOK, DUPLICATE_LABEL_CODEBOOK], ids=["plain", "shared labels"]
)
def test_streaming_silver_matches_batch_build(spark, lake, settings, deliver, codebook):
    first_df = records(spark, [*(record(n) for n in range(30)), record(1), NULL_RECORD])
    second_df = records(
        spark,
        [*(record(n) for n in range(20, 50)), record(1, race=2), record(1, race=None)],
    )
    deliver(
        [first_df, second_df],
        lambda stream_df: ingest_silver(lake, stream_df, codebook, settings),
        "append",
    )
    assert_same_rows(
        lake.load_all_splits(),
        transform_to_silver(clean(first_df.union(second_df)), codebook),
    )


def test_late_revisions_do_not_overwrite_newer_or_restore_withdrawn_cases(
    spark, tmp_path, settings, deliver
):
    def make_withdrawal(revision_id, caseid):
        return make_revision(
            revision_id,
            DST_GAP_TIMESTAMP,
            {**NULL_RECORD, "caseid": caseid},
            withdrawn=True,
        )

    undated_revision = make_revision(4, None, record(4, statefip=4))
    first_batch = [
        make_revision(1, DST_GAP_TIMESTAMP, record(1)),
        make_withdrawal(2, 2),
        make_withdrawal(3, 3),
        undated_revision,
    ]
    second_batch = [
        make_revision(5, DST_GAP_TIMESTAMP - DAY, record(1, age=9)),
        make_revision(6, DST_GAP_TIMESTAMP - DAY, record(2)),
        make_revision(7, DST_GAP_TIMESTAMP, record(3, statefip=None), withdrawn=None),
        make_withdrawal(8, 4),
        make_revision(9, DST_GAP_TIMESTAMP, record(None)),
        first_batch[0],
    ]
    path = str(tmp_path / "current")
    batches = [revisions(spark, first_batch), revisions(spark, second_batch)]
    deliver(
        batches,
        lambda stream_df: track_current_cases(stream_df, path, settings),
        "rewrite_files",
    )
    assert_same_rows(
        current_cases(spark, path).read(),
        [
            {"revision_id": 1, **record(1)},
            {"revision_id": 7, **record(3, statefip=None)},
        ],
    )


def test_daily_report_deduplicates_revisions_and_updates_earlier_days(
    spark, tmp_path, settings, deliver
):
    first_batch = [
        make_revision(1, DST_GAP_TIMESTAMP, record(1), delay=DAY),
        make_revision(2, DST_GAP_TIMESTAMP + 90 * DAY, record(2, statefip=None)),
    ]
    late_revision = make_revision(
        3,
        DST_GAP_TIMESTAMP,
        record(3),
        withdrawn=True,
        delay=DAY + timedelta(microseconds=1),
    )
    path = str(tmp_path / "report")
    batches = [
        revisions(spark, first_batch),
        revisions(
            spark,
            [
                first_batch[0],
                late_revision,
                late_revision,
                make_revision(4, None, record(4)),
            ],
        ),
    ]
    deliver(
        batches,
        lambda stream_df: track_daily_revisions(stream_df, path, settings),
        "overwrite",
    )
    assert_same_rows(
        spark.read.parquet(path),
        [(date(2022, 3, 13), 1, 2, 1, 1), (date(2022, 6, 11), None, 1, 0, 0)],
    )


def test_patient_in_multiple_batches_is_counted_once(
    spark, tmp_path, settings, deliver
):
    first_batch = [
        silver_record(1),
        silver_record(1),
        silver_record(None, sphservice=None),
    ]
    other_group_record = silver_record(1, "testing", year=None)
    second_batch = [
        silver_record(1, cmpservice=None),
        silver_record(2, sphservice=-9),
        other_group_record,
    ]
    path = str(tmp_path / "report")
    conf_before = spark.conf.getAll
    batches = [make_silver_df(spark, first_batch), make_silver_df(spark, second_batch)]
    deliver(
        batches,
        lambda stream_df: track_service_counts(stream_df, path, settings),
        "overwrite",
    )
    assert_same_rows(
        spark.read.parquet(path),
        [("training", 2020, 1, 4, 4, 2), ("testing", None, 1, 1, 1, 1)],
    )
    assert spark.conf.getAll == conf_before


def test_state_partitions_default_to_shuffle_partitions_unless_configured(
    spark, tmp_path
):
    df = revisions(spark, [make_revision(1, DST_GAP_TIMESTAMP, record(1))])
    df.write.parquet(input_dir := str(tmp_path / "inbox"))
    for configured, expected in (
        (None, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        (1, 1),
    ):
        settings = StreamSettings(
            str(tmp_path / f"checkpoint-{configured}"), state_partitions=configured
        )
        stream_df = read_parquet_stream(spark, input_dir, df.schema)
        track_current_cases(
            stream_df, str(tmp_path / f"current-{configured}"), settings
        ).awaitTermination()
        assert (
            len(list(Path(settings.checkpoint, "state", "0").glob("[0-9]*")))
            == expected
        )


def _count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the number of rows its file scan outputs, before any downstream filter."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize("layer", ["bronze", "silver"])
def test_batch_scan_prunes_stored_rows_from_other_years(spark, lake, layer):
    years = [2019 + n % 3 for n in range(60)]
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        lake.bronze().overwrite(
            records(spark, [record(n, year=year) for n, year in enumerate(years)])
        )
        write_silver(
            lake,
            make_silver_df(
                spark, [silver_record(n, year=year) for n, year in enumerate(years)]
            ),
        )
    stored_df = lake.load(layer)
    assert (
        _count_scanned_rows(
            combining.prune_to_candidate_matches(
                stored_df, stored_df.filter("caseid = 2"), DELIVERY_COLUMNS
            )
        )
        == 20
    )
