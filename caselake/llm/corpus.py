"""Shared helpers for corpus operators: text digests, document keys, and key-based filtering and deduplication."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.rows import column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = (1 << 63) - 1


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(col_name, F.lit(""))


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def has_no_words() -> Column:
    return ~text_or_empty().rlike(WORD_PATTERN)


def text_digest() -> Column:
    """Return a 128-bit digest of the text for use as a join key."""
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def id_sort_key(col_name: str = "doc_id") -> Column:
    """Return an id column as a numeric sort key, with nulls last."""
    return F.coalesce(F.col(col_name).cast("long"), F.lit(MAX_ID))


def document_key(
    *extra_cols: str, doc_id: str = "doc_id", digest: Column | None = None
) -> Column:
    """Build a non-null join key for a document. Identical texts with different ids get different keys."""
    ids_json = F.to_json(
        F.array(*(column(name).cast("string") for name in (doc_id, *extra_cols)))
    )
    return F.concat(
        text_digest() if digest is None else digest, ids_json.cast("binary")
    )


def content_hash(df: DataFrame, salt: int = 0) -> Column:
    """Return a 64-bit hash of all columns. Nested values are hashed as JSON because Spark cannot hash maps."""
    values = [
        F.to_json(column(name)) if "<" in dtype else column(name)
        for name, dtype in df.dtypes
    ]
    return F.xxhash64(F.lit(salt), *values, *map(F.isnull, values))


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array that enters the plan as one string, whereas ``lit`` sends each element separately."""
    return F.from_json(F.lit(str(list(values))), "array<long>")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, with ``digest``, ``n_bytes``, ``copies`` and ``first_id``, its smallest id.

    Duplicates are combined before the shuffle. ``text_id`` is a surrogate key, stable only once materialized.
    """
    texts = docs.groupBy(text_or_empty().alias("text")).agg(
        F.min("doc_id").cast("long").alias("first_id"), F.count("*").alias("copies")
    )
    return texts.withColumns(
        {
            "text_id": F.monotonically_increasing_id(),
            "digest": text_digest(),
            "n_bytes": F.octet_length("text").cast("long"),
        }
    )


def exclude_documents(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Return the rows of ``docs`` whose ``key`` is not in the ``key`` column of ``excluded_keys``."""
    keyed_docs = docs.select(F.struct("*").alias("document"), key.alias("key"))
    return keyed_docs.join(excluded_keys.select("key"), "key", "left_anti").select(
        "document.*"
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row per key, chosen deterministically. Return ``key`` and ``document``, a struct of all columns."""
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        key.alias("key"),
        content_hash(docs).alias("tie"),
    )
    return keyed_docs.groupBy("key").agg(F.min_by("document", "tie").alias("document"))
