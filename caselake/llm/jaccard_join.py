"""Exact Jaccard self-join on word shingles, with near duplicates clustered into connected components.

1. Deduplicate exact copies and compute PartEnum signatures for each distinct text.
2. Discard signatures that occur in only one text. Each text also drops as many of its most frequent signatures as
   it can without missing a match, so boilerplate does not turn unrelated texts into candidates.
3. Collect the texts that share a signature into a candidate group, identified by its minimum text id (``hub``).
   Signatures with the same hub share one group, so a pair with thousands of common signatures is not compared
   thousands of times.
4. Split candidate groups into blocks and verify pairs of blocks exactly. A block pair emits only a spanning forest
   of its matches, never all pairs. The first pass pairs blocks along a binary tree, which connects dense groups at
   linear cost. The second compares the texts still outside a group's largest component with all others in the group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.llm.arrays import (
    to_list_array,
    to_int64_array,
    slices_by_size,
    iter_text_chunks,
)
from caselake.llm.components import connected_components
from caselake.llm.corpus import (
    distinct_texts,
    document_key,
    id_sort_key,
    has_no_words,
    deduplicate_by_key,
    text_digest,
)
from caselake.llm.partenum import (
    PARTS_PER_GROUP,
    compute_signatures,
    signatures_per_element,
)
from caselake.llm.postings import find_repeated_postings
from caselake.llm.salting import join_salted
from caselake.llm.shingles import (
    label_components,
    intersection_sizes,
    jaccard_adjacency_matrix,
    shingle_sets,
)
from caselake.llm.work import Workspace, keep

TEXTS_PER_BLOCK = 512
BYTES_PER_BLOCK = 3 << 20
CHUNK_BYTES = 2 << 20
USUAL_WORD_BYTES = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _shingles(length: int) -> Column:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        chunks = (
            shingle_sets(texts[text_slice], length)
            for text_slice in slices_by_size(texts, CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [to_list_array(hashes.view(np.int64), sizes) for hashes, sizes in chunks]
        )

    return F.arrow_udf(compute_shingles, "array<long>")("text")


def _shingle_count(length: int) -> Column:
    def count_shingles(texts: pa.Array) -> pa.Array:
        slices = slices_by_size(texts, CHUNK_BYTES)
        return pa.array(
            np.concatenate(
                [shingle_sets(texts[text_slice], length)[1] for text_slice in slices]
            )
        )

    return F.arrow_udf(count_shingles, "long")("text")


def _shared_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    length = similarity.shingle_words
    threshold = similarity.fraction

    def extract_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for chunk in iter_text_chunks(batches):
            hashes, text_index, *metadata = compute_signatures(
                *shingle_sets(chunk["text"], length), threshold
            )
            yield [hashes, to_int64_array(chunk["text_id"])[text_index], *metadata]

    n_texts, n_bytes = texts.agg(F.count("*"), F.zeroifnull(F.sum("n_bytes"))).first()
    n_expected = PARTS_PER_GROUP * n_texts + math.ceil(
        n_bytes / USUAL_WORD_BYTES * signatures_per_element(threshold)
    )
    columns = ["key", "text_id", "band", "group", "spare"]
    return find_repeated_postings(
        texts.select("text_id", "text"), extract_postings, columns, n_expected
    )


def _drop_frequent_signatures(signatures: DataFrame, workspace: Workspace) -> DataFrame:
    """Drop each text's signatures in descending order of frequency until its ``spare`` budget is used up.

    Breaking every signature match in a group takes two differing elements, one if any signature has been dropped,
    and none if all have. All texts drop in the same order, so a similar pair keeps its rarest shared signature.
    """
    frequencies = workspace.store(signatures.groupBy("key").count())
    order_by = [F.desc("count"), "key", "group"]
    rank_in_group = F.row_number().over(
        Window.partitionBy("text_id", "band", "group").orderBy(*order_by)
    )
    running_window = (
        Window.partitionBy("text_id", "band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        signatures.join(frequencies, "key")
        .repartition("text_id")
        .withColumn("loss", rank_in_group.isin(1, PARTS_PER_GROUP).cast("int"))
        .withColumn("spent", F.sum("loss").over(running_window))
        .filter("spent > spare")
        .select("key", "text_id")
    )


def _build_candidate_groups(
    texts: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return group members as ``hub``, ``text_id`` and ``n_bytes``. Any two linked texts share at least one hub."""
    with Workspace() as temp:
        signatures = temp.store(
            _drop_frequent_signatures(
                temp.store(_shared_signatures(texts, similarity)), temp
            )
        )
        hubs = signatures.groupBy("key").agg(
            F.min("text_id").alias("hub"), F.max("text_id").alias("last")
        )
        members = (
            signatures.join(temp.store(hubs.filter("hub < last")), "key")
            .select("hub", "text_id")
            .distinct()
        )
        return workspace.store(
            members.join(texts.select("text_id", "n_bytes"), "text_id")
        )


def _block_count(condition: Column) -> Column:
    by_bytes = (
        F.zeroifnull(F.sum(F.when(condition, F.col("n_bytes")))) / BYTES_PER_BLOCK
    )
    return F.least(
        F.count_if(condition),
        F.ceil(F.greatest(F.count_if(condition) / TEXTS_PER_BLOCK, by_bytes)),
    )


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("hub", "text_id"), n_blocks)


def _assign_blocks(members: DataFrame, workspace: Workspace) -> DataFrame:
    block_counts = workspace.store(
        members.groupBy("hub").agg(_block_count(F.lit(True)).alias("blocks"))
    )
    return members.join(block_counts, "hub").withColumn(
        "block", _block_id(F.col("blocks"))
    )


def _group_block_pairs(members: DataFrame, shingles: DataFrame, partner_blocks: Column):
    """Replicate each block's shingle sets once per partner block, and group by ``hub``, ``low`` and ``high``."""
    exploded = members.join(shingles, "text_id").withColumn(
        "partner", F.explode(partner_blocks)
    )
    exploded = exploded.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return exploded.select("hub", "low", "high", "block", *shingles.columns).groupBy(
        "hub", "low", "high"
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return to_int64_array(pc.list_flatten(lists)), to_int64_array(
        pc.list_value_length(lists)
    )


def _spanning_links(
    members: DataFrame, shingles: DataFrame, partner_blocks: Column, threshold: Fraction
) -> DataFrame:
    def link_to_roots(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("text_id")
        ids = to_int64_array(block_pair["text_id"])
        roots = ids[
            label_components(
                jaccard_adjacency_matrix(
                    *_flatten_lists(block_pair["shingles"]), threshold
                )
            )
        ]
        return pa.table({"a": ids[roots != ids], "b": roots[roots != ids]})

    return _group_block_pairs(members, shingles, partner_blocks).applyInArrow(
        link_to_roots, "a long, b long"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "text_id"), "text_id", "left")
    return joined.withColumn("component", F.coalesce("component", "text_id"))


def _reblock_by_component(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Reassign blocks so that the first ``outer`` blocks hold the texts outside the group's largest component."""
    largest = members.groupBy("hub", "component").count().groupBy("hub")
    largest = workspace.store(
        largest.agg(F.max(F.struct("count", "component"))["component"].alias("core"))
    )
    members = (
        members.drop("blocks")
        .join(largest, "hub")
        .withColumn("inside", F.col("component") == F.col("core"))
    )
    inside = F.col("inside")
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    block_counts = members.groupBy("hub").agg(
        _block_count(~inside).alias("outer"), _block_count(inside).alias("inner")
    )
    block = F.when(inside, n_outer + _block_id(n_inner)).otherwise(_block_id(n_outer))
    return members.join(
        workspace.store(block_counts.filter(n_outer > 0)), "hub"
    ).withColumn("block", block)


def _find_components(
    members: DataFrame, shingles: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    block = F.col("block")
    n_blocks = F.col("blocks")
    n_outer = F.col("outer")
    parent_and_children = F.filter(
        F.array(F.floor((block - 1) / 2), 2 * block + 1, 2 * block + 2),
        lambda other: other.between(0, n_blocks - 1),
    )
    tree_partners = F.when(n_blocks == 1, F.array(block)).otherwise(parent_and_children)
    components = connected_components(
        _spanning_links(members, shingles, tree_partners, threshold), workspace
    )

    # A group of at most two blocks forms a single block pair, so the first pass has already compared all its texts.
    unresolved = workspace.store(
        _with_component(members.filter(n_blocks > 2), components)
    )
    if unresolved.isEmpty():
        return components
    partners = F.sequence(
        F.lit(0),
        F.when(block < n_outer, n_outer + F.col("inner")).otherwise(n_outer) - 1,
    )
    links = _spanning_links(
        _reblock_by_component(unresolved, workspace), shingles, partners, threshold
    )
    return connected_components(links.union(components), workspace)


def _count_links(
    members: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Count each text's linked documents, excluding exact copies. A pair counts only under its smallest shared hub."""

    def count_block_pair_links(block_pair: pa.Table) -> pa.Table:
        hub, low, high = (
            block_pair[name][0].as_py() for name in ("hub", "low", "high")
        )
        adjacency = jaccard_adjacency_matrix(
            *_flatten_lists(block_pair["shingles"]), threshold
        )
        smaller_hubs = [
            [other for other in hubs if other < hub]
            for hubs in block_pair["hubs"].to_pylist()
        ]
        adjacency &= (
            intersection_sizes(
                *_flatten_lists(pa.array(smaller_hubs, pa.list_(pa.int64())))
            )
            == 0
        )
        if low != high:
            adjacency &= to_int64_array(block_pair["block"])[:, None] != to_int64_array(
                block_pair["block"]
            )
        return pa.table(
            {
                "text_id": block_pair["text_id"],
                "links": adjacency @ to_int64_array(block_pair["copies"]),
            }
        )

    hubs = members.groupBy("text_id").agg(F.collect_list("hub").alias("hubs"))
    grouped = _group_block_pairs(
        members,
        shingles.join(hubs, "text_id"),
        F.sequence(F.lit(0), F.col("blocks") - 1),
    )
    return (
        grouped.applyInArrow(count_block_pair_links, "text_id long, links long")
        .groupBy("text_id")
        .agg(F.sum("links").alias("links"))
    )


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Cluster the distinct texts, returning one row for each.

    Rows have ``digest``, ``copies``, ``n_shingles``, ``links`` (if counted) and ``leader``, the cluster representative.
    """
    with Workspace() as workspace:
        texts = workspace.store(distinct_texts(docs))
        members = _build_candidate_groups(texts, similarity, workspace)
        candidates = texts.join(
            workspace.store(members.select("text_id").distinct()), "text_id"
        )
        shingles = workspace.store(
            candidates.select(
                "text_id",
                "copies",
                _shingles(similarity.shingle_words).alias("shingles"),
            )
        )
        members = _assign_blocks(members, workspace)
        components = _find_components(
            members, shingles.drop("copies"), similarity.fraction, workspace
        )

        text_stats = texts.withColumn(
            "n_shingles", _shingle_count(similarity.shingle_words)
        ).drop("text")
        clustered = workspace.store(_with_component(text_stats, components))
        sort_key = F.struct(
            id_sort_key("first_id").alias("order"),
            F.col("first_id").alias("doc_id"),
            "digest",
        )
        representatives = workspace.store(
            clustered.groupBy("component").agg(F.min(sort_key).alias("leader"))
        )
        clustered = clustered.join(representatives, "component")
        if count_links:
            clustered = clustered.join(
                _count_links(members, shingles, similarity.fraction), "text_id", "left"
            )
        return keep(clustered)


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its cluster) for each row of ``docs``.

    Null, empty and blank texts have no shingles and are never linked, not even to each other. Duplicate rows are all
    returned. A cluster's id is null only if all its documents have null ids. Texts are never truncated for comparison.

    ``count_links`` adds ``n_links``, the number of other rows that a row is linked to. Clustering takes roughly linear
    time even for a huge group of near duplicates, but counting has to compare every pair of distinct texts in it.
    """
    texts = _cluster_texts(docs, similarity, count_links)
    digest_counts = texts.select("digest", F.col("copies").alias("count"))
    joined = join_salted(
        docs.select("doc_id", text_digest().alias("digest")),
        texts,
        "digest",
        digest_counts,
    )
    has_words = F.col("n_shingles") > 0
    columns = {
        "component_id": F.when(has_words, F.col("leader.doc_id")).otherwise(
            F.col("doc_id")
        )
    }
    if count_links:
        columns["n_links"] = F.when(
            has_words, F.zeroifnull("links") + F.col("copies") - 1
        ).otherwise(0)
    return joined.withColumns(columns).select("doc_id", "n_shingles", *columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. Ties are broken deterministically.

    Documents without words belong to no cluster and are kept, deduplicated by id and text.
    """
    texts = _cluster_texts(docs, similarity, count_links=False)
    representatives = texts.filter(F.col("digest") == F.col("leader.digest")).select(
        "leader.*"
    )
    blank_keys = docs.filter(has_no_words()).select(document_key().alias("key"))
    retained_keys = blank_keys.union(
        representatives.select(document_key(digest=F.col("digest")))
    )
    return (
        deduplicate_by_key(docs, document_key())
        .join(keep(retained_keys.distinct()), "key", "semi")
        .select("document.*")
    )
