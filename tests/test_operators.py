"""Unit tests for operators on small DataFrames, including options that no named query uses."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caselake.functions.rows import binary_encode, row_hash, row_total
from caselake.functions.statistics import percent_text, size_stddev
from caselake.operators import combining, partitioning
from caselake.operators.cleaning import cast_to_double, clean, lowercase_columns
from caselake.operators.counting import (
    count_distinct_by_level,
    cube_levels,
    summarize_histogram,
)
from caselake.operators.decoding import Codebook, decode
from caselake.operators.profiling import profile_skew
from caselake.operators.revisions import build_version_history
from caselake.operators.scaling import normalize, standardize
from caselake.operators.validation import (
    SchemaContract,
    SchemaMismatchError,
    require_no_nulls,
)
from caselake.runtime import literal_table, session_settings
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_clean_keeps_partially_null_rows_and_is_idempotent(spark):
    df = literal_table(
        spark, [(1, "x"), (1, "x"), (1, None), (None, None)], "`A.b` int, C string"
    )
    assert_same_rows(clean(clean(df)), [(1, "x"), (1, None)])
    assert lowercase_columns(df).columns == ["a.b", "c"]


def test_decode_does_not_chain_lookups(either_mode):
    codebook = Codebook.from_json('{"KIND": {"1": "2", "2": "two ", "-9": "n/a"}}')
    df = literal_table(either_mode, [(1,), (2,), (-9,), (7,), (None,)], "kind int")
    assert_same_rows(
        decode(df, codebook, ["kind"]), [("2",), ("two ",), ("n/a",), ("7",), (None,)]
    )


def test_decode_rejects_column_missing_from_codebook(spark):
    with pytest.raises(KeyError, match="id"):
        decode(spark.range(1), Codebook({"kind": {1: "one"}}), ["id"])


def test_codebook_detects_ambiguous_codes():
    codebook = Codebook(
        {"a": {1: "x", 2: "x", 3: "y", 4: "7", 5: "", 6: "6"}, "b": {1: "x", 2: "07"}}
    )
    assert codebook.ambiguous_codes("a") == {1, 2, 4, 7, 5, None}
    assert codebook.ambiguous_codes("b") == set()


def test_binary_encode_and_row_total(either_mode):
    df = literal_table(
        either_mode, [(1, 1), (2, 2**31 - 1), (-9, 2), (None, 2)], "a int, b int"
    )
    result_df = df.select(
        binary_encode("a", [2]),
        binary_encode("a", [2], missing=[-9, None]),
        row_total(["a", "b"]),
    )
    assert_same_rows(
        result_df, [(1, 1, 2), (0, 0, None), (1, None, -7), (1, None, None)]
    )


def test_cast_to_double_accepts_string_and_numeric_columns(either_mode):
    df = literal_table(
        either_mode, [(" +4.50 ", 1), ("1e1", 2), ("NaN", None)], "a string, b int"
    )
    assert_same_rows(
        cast_to_double(df, ["a", "b"]), [(4.5, 1.0), (None, 2.0), (None, None)]
    )


def test_scaling_handles_constant_and_varying_columns(either_mode):
    df = literal_table(
        either_mode, [(1, 0.1), (2, 0.1), (3, 0.1), (None, None)], "a int, b double"
    )
    scaled_df = standardize(normalize(df, ["a", "b"]), ["a", "b"]).drop("a", "b")
    assert_same_rows(
        scaled_df,
        [
            (0.0, None, -1.0, 0.0),
            (0.5, None, 0.0, 0.0),
            (1.0, None, 1.0, 0.0),
            (None,) * 4,
        ],
    )


def test_normalize_fits_on_training_data_and_ignores_sentinel_values(spark):
    training_df = literal_table(spark, [(-9,), (1,), (11,)], "age int")
    testing_df = literal_table(spark, [(-9,), (6,), (21,)], "age int")
    assert_same_rows(
        normalize(testing_df, ["age"], fit_on=training_df, ignore=[-9]),
        [(-9, None), (6, 0.5), (21, 2.0)],
    )


def test_row_hash_distinguishes_null_positions(spark):
    df = literal_table(spark, [(1, None), (None, 1)], "a int, b int")
    assert df.select(row_hash(["a", "b"])).distinct().count() == 2


def test_percent_text_rounds_half_to_even(spark):
    df = literal_table(
        spark, [(1, 800), (3, 800), (5, 5), (None, 5)], "n bigint, total bigint"
    )
    assert_same_rows(
        df.select(percent_text(df.n, df.total)),
        [("0.12",), ("0.38",), ("100.00",), (None,)],
    )


def test_size_stddev_is_numerically_stable_for_large_similar_counts(spark):
    sizes = [10**13, 10**13 + 1, 10**13 + 3]
    df = literal_table(spark, [(size,) for size in sizes], "n bigint")
    assert df.agg(size_stddev("n")).first()[0] == pytest.approx(
        statistics.stdev(sizes), rel=1e-12
    )


def test_profile_skew_computes_cardinality_for_any_data_type(spark):
    rows = [
        (0.0, b"\xff", ["a, b"], "null"),
        (-0.0, b"\xfe", ["a", "b"], None),
        (None, None, None, ""),
    ]
    df = literal_table(spark, rows, "d double, b binary, l array<string>, s string")
    assert_same_rows(
        profile_skew(df).select("column_name", "cardinality"),
        [("d", 2), ("b", 3), ("l", 3), ("s", 3)],
    )


def test_partition_column_is_ranked_by_cardinality_then_skew_then_position(spark):
    rows = [(1, 1, 1, None), (2, 1, 1, None), (3, 1, 2, 7), (4, 2, 2, 7)]
    df = literal_table(spark, rows, "id int, uneven int, even int, twin int")
    assert partitioning.choose_partition_column(df) == "even"
    assert partitioning.choose_partition_column(df, threshold=1.0) == "id"
    assert (
        partitioning.choose_partition_column(df, threshold=1.0, max_folders=3) == "even"
    )
    assert partitioning.choose_partition_column(df, threshold=0.49) is None


def test_schema_contract_reports_all_mismatched_columns(spark):
    contract = SchemaContract.of(StructType.fromDDL("a int, b int, c array<int>"))
    contract.enforce(literal_table(spark, [], "c array<int>, b int not null, a int"))
    with pytest.raises(
        SchemaMismatchError,
        match="a is missing; A is extra; b is long, not integer; c is",
    ) as exc_info:
        contract.enforce(literal_table(spark, [], "A int, b bigint, c array<string>"))
    assert exc_info.value.failure == "missing"


def test_require_no_nulls_reports_columns_with_nulls(spark):
    df = literal_table(spark, [(1, None), (2, None)], "a int, b int")
    assert require_no_nulls(df, ["a"]) is df
    with pytest.raises(ValueError, match=r"b \(2\)"):
        require_no_nulls(df)


def test_set_differences_use_null_safe_equality(spark):
    left_df = literal_table(
        spark, [(1, None), (1, 2), (1, 2), (None, 3)], "a int, b int"
    )
    right_df = literal_table(spark, [(None, 1), (9, 9)], "b int, a int")
    assert_same_rows(combining.except_distinct(left_df, right_df), [(1, 2), (None, 3)])
    assert_same_rows(
        combining.except_keeping_duplicates(left_df, right_df),
        [(1, 2), (1, 2), (None, 3)],
    )


@pytest.mark.parametrize("limit", [None, "MAX_BROADCAST_HASHES", "MAX_PRUNING_GROUPS"])
def test_candidate_matches_are_unchanged_when_limits_are_exceeded(
    spark, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(combining, limit, 1)
    existing_rows = [(None, 1), (None, 2), (5, 1)]
    batch_df = literal_table(spark, [(None, 1), (6, 1)], "state int, id int")
    matches_df = combining.prune_to_candidate_matches(
        literal_table(spark, existing_rows, batch_df.schema), batch_df, ["state"]
    )
    assert_same_rows(matches_df, existing_rows[:1])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert ("Broadcast" in get_executed_plan(matches_df.select("*"))) == (
            limit is None
        )


def test_large_batch_does_not_broadcast_existing_row_hashes(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_materialize = combining.materialize
    monkeypatch.setattr(combining, "MAX_BROADCAST_HASHES", 1)
    monkeypatch.setattr(
        combining,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    spark.range(1000).withColumn("state", F.lit(1)).write.parquet(
        path := str(tmp_path / "stored")
    )
    batch_df = literal_table(
        spark, [(7, 1), (7, 1), (1000, 1), (1000, 1)], "id long, state int"
    )
    assert_same_rows(
        combining.prune_to_candidate_matches(
            spark.read.parquet(path), batch_df, ["state"]
        ),
        [(7, 1)],
    )
    assert plans and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("hot_keys", [0, 1, 5])
def test_hot_keys_bypass_join_without_changing_result(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(combining, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(combining, "MAX_HOT_KEYS", hot_keys)
    rows = list(enumerate([1] * 9 + [2] * 3 + [3] * 2 + [4] + [None] * 3))
    df = literal_table(spark, rows, "number int, key int")
    assert_same_rows(
        combining.filter_keys_having(df, "key", having=F.count("*") > 1), rows[:14]
    )


def test_distinct_counts_match_builtin_cube_with_hot_key(spark):
    rng = random.Random(1)
    ids = [rng.choice([0, None, rng.randrange(150)]) for _ in range(600)]
    rows = [
        (key, rng.choice([1, 2, None]), rng.choice("xyz"), rng.random() < 0.3)
        for key in ids
    ]
    df = literal_table(spark, rows, "id int, a int, b string, met boolean")
    counts_df = count_distinct_by_level(
        df, "id", cube_levels(["a", "b"]), "level", {"ids": F.col("met")}
    )
    expected_df = df.cube("a", "b").agg(
        F.count("*"), F.count_distinct(F.when(F.col("met"), F.col("id")))
    )
    assert_same_rows(counts_df.drop("level"), expected_df)


@pytest.mark.parametrize("bucket_width", [0.01, 1.0, 100.0])
def test_histogram_median_is_exact(spark, bucket_width):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(-20, 60) / 4 for _ in range(size)]
        for size in (1, 2, 3, 4, 51, 200)
    }
    rows = [
        (size, *value_count)
        for size, values in groups.items()
        for value_count in Counter(values).items()
    ]
    histogram_df = literal_table(spark, rows, "size int, value double, n bigint")
    assert_same_rows(
        summarize_histogram(histogram_df, ["size"], "value", "n", bucket_width),
        [
            (size, size, statistics.mean(values), statistics.median(values))
            for size, values in groups.items()
        ],
    )


def test_version_history_is_unchanged_when_hot_keys_are_sliced(spark):
    rng = random.Random(3)
    start_time = datetime(2022, 1, 1)
    # Key 0 changes often. Key 1 is resent unchanged, so some of its slices start no new version.
    changes = [
        (
            key,
            start_time + timedelta(hours=rng.randrange(3)),
            seq_no,
            5 if key == 1 else rng.choice([1, 1, 1, None]),
        )
        for seq_no, key in enumerate([0] * 300 + [1] * 300 + [2, 2, 3, None])
    ]
    df = literal_table(
        spark, changes + changes[::7], "key int, at timestamp_ntz, number int, code int"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        sliced_df = build_version_history(
            df, "key", ["at", "number"], ["code"], max_changes_per_task=10
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert "_slice" in get_executed_plan(sliced_df)
    assert_same_rows(
        sliced_df, build_version_history(df, "key", ["at", "number"], ["code"])
    )
