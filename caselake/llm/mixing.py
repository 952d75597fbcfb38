"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size blocks, using only DataFrame functions.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and the resulting word stream is
split into equal blocks. Each position in the mix (a seat, in apportionment terms) goes to the source with the highest
quotient target / (2 x blocks won + 1). Consecutive seats form a shard, so every prefix of the shards is itself an
exact apportionment. Blocks are selected afterwards: each source contributes a prefix of its stream, so nothing
repeats before a full epoch is used, and a seeded permutation assigns those blocks to its seats.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.llm.corpus import document_key, deduplicate_by_key, word_count
from caselake.llm.numbering import number_rows, permute
from caselake.llm.salting import join_salted
from caselake.llm.work import Workspace, keep

# A source's documents and quotients are processed in chunks of this size, to spread a large source over many tasks.
CELL = 4096


@dataclass(frozen=True)
class MixConfig:
    """``budget`` is the mix size as a multiple of the corpus size; each word is used at most ``max_epochs`` times."""

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 128
    blocks_per_shard: int = 8192
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "The budget cannot be negative, and epochs, blocks and shards need a size of 1 or more"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``documents`` has one row per input row, with ``number``, ``key``, ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken``, the total word count of its spans. ``quotas`` has the number of
    ``blocks`` per ``shard`` and ``source``. ``spans`` lists the contents of each ``slot`` of a ``shard``: ``words``
    words from document ``number``, starting at ``first_word`` and placed at ``block_offset``.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weights`` round-robin to sources in code point order, null last."""
    numbered, _ = number_rows(
        docs.select("source").distinct(), [F.isnull("source"), F.col("source")]
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("number") % len(weights)).cast("int")
    ]
    return numbered.select("record.source", weight.alias("weight"))


def _assign_source_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``start`` offset in its source's stream, ``source_size`` and ``line`` (numeric source id)."""
    numbered, _ = number_rows(
        doc_sizes, [F.col("source"), F.xxhash64(F.lit(seed), "key"), F.col("key")]
    )
    docs = numbered.select("record.*", "number").withColumn(
        "cell", F.struct("source", _div(F.col("number"), CELL))
    )
    source_window = Window.partitionBy("cell.source")
    chunks = docs.groupBy("cell").agg(
        F.sum("size").alias("words"), F.min("number").alias("first")
    )
    chunks = chunks.select(
        "cell",
        (F.sum("words").over(source_window.orderBy("first")) - F.col("words")).alias(
            "cell_start"
        ),
        F.sum("words").over(source_window).alias("source_size"),
        F.min("first").over(source_window).alias("line"),
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("cell").orderBy("number")
    ) - F.col("size")
    return (
        docs.join(chunks, "cell")
        .withColumn("start", F.col("cell_start") + local_offset)
        .drop("cell", "cell_start")
    )


def _with_targets(sources: DataFrame, rule: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity until all targets fit."""
    capacity = (F.col("source_size") * rule.max_epochs).cast("double")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity < F.col("weight") * words_per_weight
        n_capped, capped_words, uncapped_weight, corpus_words = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, sources.weight)),
            F.sum("source_size"),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * words_per_weight)
            )
        words_per_weight = (
            rule.budget * corpus_words - (capped_words or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped


def _apportion_blocks(sources: DataFrame, rule: MixConfig) -> DataFrame:
    """Return one row per ``seat``, with its source id (``line``) and that source's count of earlier seats (``won``)."""
    n_seats = round((sources.agg(F.sum("target")).first()[0] or 0) / rule.block_words)
    last_block = _div(F.col("source_size") * rule.max_epochs - 1, rule.block_words)
    chunks = sources.filter("target > 0").withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_block, F.lit(CELL)))
    )
    seats_won = F.explode(
        F.sequence("first", F.least(F.col("first") + CELL - 1, last_block))
    )
    candidates = chunks.repartition("line", "first").select(
        "line", "source", "target", seats_won.alias("won")
    )
    ranked, _ = number_rows(
        candidates, [-F.col("target") / (2 * F.col("won") + 1), F.col("line")]
    )
    return (
        ranked.filter(F.col("number") < n_seats)
        .select("record.*", F.col("number").alias("seat"))
        .drop("target")
    )


def _epoch_offsets(rule: MixConfig) -> list[Column]:
    """Return a document's start offset in its source's stream for each epoch."""
    return [
        F.col("start") + epoch * F.col("source_size")
        for epoch in range(rule.max_epochs)
    ]


def _fill_seats(
    documents: DataFrame, seats: DataFrame, totals: DataFrame, rule: MixConfig
) -> DataFrame:
    """Assign a block to each seat and return the document spans that make up those blocks."""
    block = permute(
        F.col("won"), F.col("blocks"), F.xxhash64(F.lit(rule.seed), "source")
    )
    seat_counts = totals.select("line", F.col("blocks").alias("count"))
    seat_blocks = join_salted(seats, totals, "line", seat_counts).select(
        "line", "seat", block.alias("block")
    )

    size = F.col("size")
    doc_start = F.col("begin")
    block_start = F.col("block") * rule.block_words
    epoch_docs = documents.filter(size > 0).withColumn(
        "begin", F.explode(F.array(*_epoch_offsets(rule)))
    )
    overlapping_blocks = F.sequence(
        _div(doc_start, rule.block_words), _div(doc_start + size - 1, rule.block_words)
    )
    span_start = F.greatest(doc_start, block_start)
    span_end = F.least(doc_start + size, block_start + rule.block_words)
    return (
        epoch_docs.withColumn("block", F.explode(overlapping_blocks))
        # Force a sort-merge join: Spark underestimates the size of the exploded rows and might broadcast them.
        .join(seat_blocks.hint("merge"), ["line", "block"]).select(
            _div(F.col("seat"), rule.blocks_per_shard).alias("shard"),
            (F.col("seat") % rule.blocks_per_shard).alias("slot"),
            (span_start - block_start).alias("block_offset"),
            "number",
            "doc_id",
            "source",
            (span_start - doc_start).alias("first_word"),
            (span_end - span_start).alias("words"),
        )
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, rule: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` by their ``source`` column, using ``weights``, a table of ``source`` and ``weight``.

    Each source ends up within about one block of its target. Null is treated as a regular source. Sources without
    a positive weight contribute nothing, and multiple weights for one source are summed. Tied quotients go to the
    source that sorts first. Documents without words are never sampled, duplicate rows count as separate documents,
    and empty input gives an empty plan. The plan is deterministic for the same rows and seed.
    """
    doc_sizes = docs.select(
        document_key("source").alias("key"),
        "doc_id",
        "source",
        word_count().alias("size"),
    )
    with Workspace() as workspace:
        documents = keep(_assign_source_offsets(workspace.store(doc_sizes), rule.seed))
    weights = (
        weights.filter("weight > 0")
        .groupBy(F.col("source").alias("weighted"))
        .agg(F.sum("weight").alias("sum"))
    )
    sources = documents.groupBy("line", "source", "source_size").count()
    sources = sources.join(
        weights, F.col("source").eqNullSafe(F.col("weighted")), "left"
    )
    sources = _with_targets(
        keep(sources.withColumn("weight", F.zeroifnull("sum").cast("double"))), rule
    )

    seats = _apportion_blocks(sources, rule)
    shard = _div(F.col("seat"), rule.blocks_per_shard).alias("shard")
    quotas = seats.groupBy(shard, "line", "source").agg(F.count("*").alias("blocks"))
    totals = keep(quotas.groupBy("line").agg(F.sum("blocks").alias("blocks")))
    spans = _fill_seats(documents, seats, totals, rule)

    usage = spans.groupBy("number").agg(F.sum("words").alias("taken"))
    report = join_salted(
        documents, sources.select("line", "target"), "line", sources
    ).join(usage, "number", "left")
    columns = ["number", "key", "doc_id", "source", "size", "source_size", "target"]
    return MixPlan(
        report.select(*columns, F.zeroifnull("taken").alias("taken")),
        quotas.drop("line"),
        spans,
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, rule: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mix as full rows of ``docs``, each repeated as many times as :func:`plan_mix` samples it.

    Each source's last block may end mid-document; that document's repeat count is rounded to the nearest integer.
    """
    sampled = plan_mix(docs, weights, rule).documents.filter("taken > 0")
    counts = sampled.groupBy("key").agg(
        F.sum(F.round(F.col("taken") / F.col("size")).cast("long")).alias("times")
    )
    chunk_start = F.explode(F.sequence(F.lit(0), F.col("times") - 1, F.lit(CELL)))
    selected = deduplicate_by_key(docs, document_key("source")).join(
        keep(counts.filter("times > 0")), "key"
    )
    repeat_index = F.explode(
        F.sequence("first", F.least(F.col("first") + CELL, "times") - 1)
    )
    return (
        selected.withColumn("first", chunk_start)
        .select("document", repeat_index)
        .select("document.*")
    )
