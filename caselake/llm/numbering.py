"""Global row numbering without a single-partition window, and seeded permutations of row numbers."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.llm.corpus import long_array_literal
from caselake.llm.work import keep

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
ROW_INDEX_BITS = 33
FEISTEL_ROUNDS = 6
# Cycle walking only visits values between ``size`` and the next perfect square. For sizes up to 1,024 there are fewer
# such values than this limit; for larger sizes, each step stays out of range with probability below 1/16.
MAX_CYCLE_WALK_STEPS = 64


def number_rows(df: DataFrame, order_by: Sequence[Column]) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``record`` (a struct of all columns) and a gapless 0-based ``number``, and the row count.

    Rows are range-partitioned, sorted and materialized; only partition sizes are collected to the driver. Ties on
    ``order_by`` are split by input partition, so a heavily repeated sort key does not skew a single task.
    """
    keyed = df.select(
        F.struct("*").alias("record"),
        F.struct(*order_by).alias("key"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = keyed.repartitionByRange("key", "origin").sortWithinPartitions("key")
    materialized = keep(
        sorted_df.select("record", F.monotonically_increasing_id().alias("place"))
    )
    partition_id = F.shiftright("place", ROW_INDEX_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    row_number = long_array_literal(offsets)[partition_id] + F.col("place") % (
        1 << ROW_INDEX_BITS
    )
    return materialized.select("record", row_number.alias("number")), offsets[-1]


def permute(index: Column, size: Column, seed: Column) -> Column:
    """Map ``index`` through a seeded permutation of 0 to ``size`` - 1, computed independently for each row.

    A Feistel network permutes a domain of the smallest perfect square >= ``size``. Out-of-range results are
    encrypted again (cycle walking), which brings them back into range and keeps the mapping bijective.
    """
    radix = F.floor(F.sqrt(size - 1)) + 1

    def feistel_round(value: Column, round_number: Column) -> Column:
        left = F.call_function("div", value, radix)
        right = value % radix
        return (
            right * radix
            + (left + F.pmod(F.xxhash64(seed, round_number, right), radix)) % radix
        )

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), value, feistel_round
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_CYCLE_WALK_STEPS)),
        encrypt(index.cast("long")),
        lambda value, _: F.when(value < size, value).otherwise(encrypt(value)),
        lambda value: F.when(
            value >= size, F.raise_error("A walk did not return; use another seed")
        ).otherwise(value),
    )
