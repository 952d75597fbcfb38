"""Row-wise column expressions: encodings, totals, keys, bitmasks and deterministic random values."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_one(name: str) -> Column:
    """Return true where the column equals 1, and false for any other code or null."""
    return column(name).eqNullSafe(1)


def isin_null_safe(name: str, values: Collection) -> Column:
    """Null-safe ``isin``: None in ``values`` matches null, and the result is never null."""
    value = column(name)
    non_null_match = value.isNotNull() & value.isin(
        [item for item in values if item is not None]
    )
    return non_null_match | value.isNull() if None in values else non_null_match


def binary_encode(
    name: str, zero_values: Collection, missing: Collection = ()
) -> Column:
    """Encode ``zero_values`` as 0, ``missing`` values as null and everything else, including null, as 1."""
    encoded = F.when(isin_null_safe(name, zero_values), 0).otherwise(1)
    return F.when(~isin_null_safe(name, missing), encoded) if missing else encoded


def row_total(columns: Sequence[str]) -> Column:
    """Sum integer columns row-wise. The result is null if any input is null or the sum overflows 32 bits."""
    return reduce(add, (column(name).cast("long") for name in columns)).try_cast("int")


def stratum_key(columns: Sequence[str]) -> Column:
    """Build a display label for a stratum. Nulls are skipped, so group by the underlying columns instead."""
    return F.concat_ws("_", *map(column, columns))


def concat_matching_names(conditions: Mapping[str, Column], separator: str) -> Column:
    """Concatenate, in order, the names whose condition is true. Returns an empty string if none match."""
    return F.concat_ws(
        separator, *(F.when(condition, name) for name, condition in conditions.items())
    )


def encode_bitmask(columns: Sequence[str]) -> Column:
    """Pack up to 31 columns into a compact integer key, setting bit k when the k-th column equals 1."""
    return reduce(
        add,
        (
            F.when(is_one(name), 1 << bit).otherwise(0)
            for bit, name in enumerate(columns)
        ),
    )


def has_bit(mask: Column | str, bit: Column | int) -> Column:
    return F.getbit(mask, F.lit(bit)) == 1


def decode_bitmask(mask: Column | str, names: Sequence[str]) -> Column:
    """Format a mask from :func:`encode_bitmask` as 'first+second', or 'none' if no bits are set."""
    label = concat_matching_names(
        {name: has_bit(mask, bit) for bit, name in enumerate(names)}, "+"
    )
    return F.when(F.bit_count(mask) > 0, label).otherwise("none")


def row_hash(columns: Sequence[str], salt: str = "") -> Column:
    """Compute a 64-bit hash of the columns. Spark's hash functions skip nulls, so null flags are hashed too."""
    values = [column(name) for name in columns]
    return F.xxhash64(F.lit(salt), *values, *map(F.isnull, values))


def seeded_uniform(columns: Sequence[str], seed: int, namespace: str) -> Column:
    """Hash the row's values to a uniform number in [0, 1) that is stable across retries and repartitioning.

    Different namespaces produce independent values, even with the same seed.
    """
    return F.shiftrightunsigned(row_hash(columns, f"{namespace}:{seed}"), 11) / float(
        1 << 53
    )
