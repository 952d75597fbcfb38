"""Semi and anti joins against a set of keys, without shuffling the rest of a large table."""

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from caselake.functions.rows import column
from caselake.runtime import materialize

# Broadcast limits. With more keys, more Bloom filter false positives reach the join, but the result is the same.
MAX_BROADCAST_KEYS = 500_000
MAX_FILTER_WORDS = 1_000_000

KEYS_PER_WORD = 8
BITS_PER_KEY = 3


def _are_integer_columns(df: DataFrame, columns: list[str]) -> bool:
    return all(
        isinstance(field.dataType, IntegralType)
        for field in df.select(*map(column, columns)).schema
    )


class KeySet:
    """A set of join keys used as the right side of semi and anti joins. A key containing a null never matches.

    A small key set is broadcast. For a large set of integer keys, a bounded-size Bloom filter (a table of 64-bit
    words) is broadcast instead, and only the rows that pass it are shuffled for the exact join.
    ``keys_df`` is scanned several times, so it should be cheap to read.
    """

    def __init__(self, keys_df: DataFrame):
        self._keys, self._words = keys_df, None
        if (key_count := keys_df.count()) <= MAX_BROADCAST_KEYS:
            self._keys = F.broadcast(keys_df)
        elif _are_integer_columns(keys_df, keys_df.columns):
            # Force a sort-merge join: sequential keys compress so well that Spark, estimating from file size,
            # would broadcast many millions of them.
            self._keys = keys_df.hint("merge")
            word_index, bitmask = self._place(
                min(ceil(key_count / KEYS_PER_WORD), MAX_FILTER_WORDS)
            )
            self._words = F.broadcast(
                materialize(
                    keys_df.groupBy(word_index.alias("_word_no")).agg(
                        F.bit_or(bitmask).alias("_word")
                    )
                )
            )
            all_bits_set = (word_index == F.col("_word_no")) & (
                bitmask.bitwiseAND(F.bitwise_not("_word")) == 0
            )
            self._passes = reduce(
                and_,
                (column(name).isNotNull() for name in keys_df.columns),
                all_bits_set,
            )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key (semi join)."""
        if self._can_filter(df):
            df = df.join(self._words, self._passes, "semi")
        return df.join(self._keys, self._keys.columns, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no key (anti join). ``df`` may be scanned twice."""
        if not self._can_filter(df):
            return df.join(self._keys, self._keys.columns, "anti")
        candidates_df, unmatched_df = (
            df.join(self._words, self._passes, how) for how in ("semi", "anti")
        )
        return candidates_df.join(self._keys, self._keys.columns, "anti").unionByName(
            unmatched_df
        )

    def _can_filter(self, df: DataFrame) -> bool:
        return self._words is not None and _are_integer_columns(df, self._keys.columns)

    def _place(self, word_count: int) -> tuple[Column, Column]:
        """Return the Bloom filter word index and bitmask for a row's key."""
        key_hash = F.xxhash64(
            *(column(name).cast("long") for name in self._keys.columns)
        )
        bit_positions = (
            F.shiftrightunsigned(key_hash, 58 - 6 * n).bitwiseAND(63).cast("int")
            for n in range(BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        return F.pmod(key_hash, word_count), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )
