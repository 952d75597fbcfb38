"""Salted joins that spread the rows of a skewed join key across multiple tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.llm.corpus import content_hash
from caselake.llm.work import keep

# A key is hot if its row count exceeds both ``ROWS_PER_SALT`` and 1 / ``MOST_HOT_KEYS`` of all rows.
ROWS_PER_SALT = 1_000
MOST_HOT_KEYS = 100_000


def _find_hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    """Return each hot key with its number of ``salts``. The threshold yields fewer than ``MOST_HOT_KEYS`` keys."""
    rows_per_salt = F.greatest(
        F.lit(ROWS_PER_SALT), key_counts.agg(F.sum("count")).scalar() / MOST_HOT_KEYS
    )
    return key_counts.select(
        key, F.ceil(F.col("count") / rows_per_salt).alias("salts")
    ).filter("salts > 1")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` of any size. ``key_counts`` holds the row ``count`` per ``key``.

    Rows with a hot key, including exact duplicates, are spread across salts, and the matching lookup row is
    replicated for each salt. This adds fewer than ``MOST_HOT_KEYS`` rows to the lookup. The counts affect only the
    data distribution, never the result.
    """
    hot_keys = F.broadcast(keep(_find_hot_keys(key_counts, key)))
    num_salts = F.coalesce("salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(content_hash(df), F.spark_partition_id()), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = (
        df.join(hot_keys, key, "left").withColumn("salt", row_salt).drop("salts")
    )
    replicated_lookup = (
        lookup.join(hot_keys, key, "left").withColumn("salt", all_salts).drop("salts")
    )
    return salted_df.join(replicated_lookup, [key, "salt"], how).drop("salt")
