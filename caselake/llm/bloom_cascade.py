"""Exact set membership tests over a known key universe, using a Bloom filter cascade inlined as literals."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.llm.corpus import long_array_literal
from caselake.llm.work import Workspace

MAX_HASHES = 12


def _bit_positions(
    key: Column, level: int, num_hashes: int, num_words: int
) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(level), F.lit(index), key), F.lit(64 * num_words))
        for index in range(num_hashes)
    ]


def _word(position: Column) -> Column:
    return F.shiftright(position, 6).cast("int")


def _bit_offset(position: Column) -> Column:
    return (position % 64).cast("int")


@dataclass(frozen=True)
class BloomFilter:
    level: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, num_negatives: int, level: int
    ) -> "BloomFilter":
        """Build a filter sized for about ``num_keys / 2`` false positives among ``num_negatives`` other keys.

        The bits are set on the executors. At most 18 bits per key are collected to the driver.
        """
        num_hashes = min(
            MAX_HASHES,
            max(2, math.ceil(math.log2(2 * max(num_negatives, 1) / num_keys))),
        )
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
        position = F.col("position")
        positions_df = keys.select(
            F.explode(
                F.array(*_bit_positions(F.col("key"), level, num_hashes, num_words))
            ).alias("position")
        )
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), _bit_offset(position)
        )
        words = dict(
            positions_df.groupBy(_word(position)).agg(F.bit_or(mask)).collect()
        )
        return cls(
            level, num_hashes, tuple(words.get(index, 0) for index in range(num_words))
        )

    def might_contain(self, key: Column) -> Column:
        words = long_array_literal(self.words)
        positions = F.array(
            *_bit_positions(key, self.level, self.hashes, len(self.words))
        )
        return F.forall(
            positions,
            lambda position: F.getbit(words[_word(position)], _bit_offset(position))
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. Level 0 encodes the members, and each later level encodes the false positives of
    the previous level until none remain. The first level that rejects a key determines its membership.

    Its size scales with the number of members rather than the size of the universe.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> "BloomCascade":
        """Build a cascade from two DataFrames with a ``key`` column. Duplicate and null keys are dropped."""
        tagged_df = members.select("key", F.lit(True).alias("member")).union(
            universe.select("key", F.lit(False))
        )
        levels: list[BloomFilter] = []
        with Workspace() as workspace:
            keys = workspace.store(
                tagged_df.dropna()
                .groupBy("key")
                .agg(F.bool_or("member").alias("member"))
            )
            positives, negatives = keys.filter("member"), keys.filter("NOT member")
            num_positives, num_negatives = keys.agg(
                F.count_if("member"), F.count_if(~F.col("member"))
            ).first()
            while num_positives:
                levels.append(
                    BloomFilter.of(positives, num_positives, num_negatives, len(levels))
                )
                positives, negatives = (
                    workspace.store(
                        negatives.filter(levels[-1].might_contain(F.col("key")))
                    ),
                    positives,
                )
                num_positives, num_negatives = positives.count(), num_positives
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership. Exact for members and keys in the universe; other keys may be false positives."""
        is_member = F.lit(len(self.levels) % 2 == 1)
        for bloom in reversed(self.levels):
            is_member = F.when(bloom.might_contain(key), is_member).otherwise(
                bloom.level % 2 == 1
            )
        return is_member
