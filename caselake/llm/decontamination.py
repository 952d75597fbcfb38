"""Detect training documents that leak benchmark items, using BM25 retrieval followed by an n-gram overlap check.

The items are indexed and the corpus supplies the queries, so no document text is shuffled. Each document is split
into passages with 50% overlap. Each item is indexed in full, as are its question and answer if they are long enough
to leak on their own, all as overlapping entries of at most half a passage. Any occurrence of an entry in a document
is therefore fully contained in some passage. A passage retrieves every entry whose score threshold it reaches, and
a long verbatim match always reaches that threshold.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.llm.arrays import (
    to_list_array,
    to_int64_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    iter_text_chunks,
)
from caselake.llm.corpus import document_key, text_or_empty, exclude_documents
from caselake.llm.wand import BlockMaxIndex
from caselake.llm.words import split_terms
from caselake.llm.work import Workspace, keep

BM25_K1, BM25_B = 1.2, 0.75
# Impacts are quantized to integers, scaled so that an entry's own text gets this score.
SCORE_SCALE = 1 << 20
# Matches through the last sentence or line boundary, up to the next word.
SENTENCE_BOUNDARY_PATTERN = r"(?s)\A.*(?:[.?!:]\s|\n)\s*+(?=\S)"
MATCH_ARROW_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "item": pa.int64(),
        "score": pa.float64(),
        "in_question": pa.int64(),
        "in_answer": pa.int64(),
        "verbatim": pa.bool_(),
    }
)
MATCH_SCHEMA = "key binary, item long, score double, in_question long, in_answer long, verbatim boolean"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for candidate retrieval and leak detection.

    A passage retrieves an entry if its BM25 score is at least ``min_score`` times the score of the entry's own text,
    or at least the score of the entry's lowest-scoring n-gram of ``min_words_alone`` words.

    An item's word is matched if it is part of an n-gram of ``run_words`` words that also occurs in or next to such
    a passage. A question or answer is leaked if at least ``min_overlap`` of its words are matched. An item is leaked
    if both parts are, with ``min_words`` matched in total, or if either part is, with ``min_words_alone`` matched.
    It is also leaked if the document contains ``min_words_alone`` of its words consecutively, at any overlap ratio.
    """

    passage_words: int = 128
    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 8
    min_words_alone: int = 13

    def __post_init__(self):
        if self.passage_words < 2 or self.run_words < 1 or not 0 < self.min_score <= 1:
            raise ValueError(
                "A passage needs two words, a run one, and the score must be above 0 and at most 1"
            )
        if not self.run_words <= self.min_words_alone <= self.stride:
            raise ValueError(
                "The words that leak alone must make up a run, and fit in half a passage"
            )

    @property
    def stride(self) -> int:
        return self.passage_words // 2


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``answer``, the last sentence or line, and ``question``, the rest.

    A single-sentence text becomes the question, with an empty answer.
    """
    text = text_or_empty()
    question = F.coalesce(
        F.nullif(F.regexp_extract(text, SENTENCE_BOUNDARY_PATTERN, 0), F.lit("")), text
    )
    return items.select(
        "item_id",
        question.alias("question"),
        F.substr(text, F.length(question) + 1).alias("answer"),
    )


def _tokenize_items(items: DataFrame) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        return to_list_array(words.vocabulary.take(words.codes), words.counts)

    question, answer = (
        F.arrow_udf(tokenize, "array<string>")(name) for name in ("question", "answer")
    )
    items = items.select(
        "item_id", question.alias("question"), answer.alias("answer")
    ).distinct()
    return items.select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        F.size("question").alias("question_words"),
        F.size("answer").alias("answer_words"),
        F.concat("question", "answer").alias("terms"),
    )


def _build_index_entries(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Split items into index entries with ``item``, ``piece`` and ``terms``.

    Entries overlap so that every n-gram of ``min_words_alone`` words is fully contained in one of them.
    """
    question = F.slice("terms", 1, F.col("question_words"))
    answer = F.slice("terms", F.col("question_words") + 1, F.col("answer_words"))
    overlap = rule.min_words_alone - 1

    def needs_separate_entry(part: Column) -> Column:
        return F.size(part).between(rule.min_words_alone, F.size("terms") - 1)

    def split_into_entries(part: Column) -> Column:
        num_ngrams = F.size(part) - overlap
        num_entries = F.greatest(F.ceil(num_ngrams / (rule.stride - overlap)), F.lit(1))

        def slice_entry(index: Column) -> Column:
            start, end = (
                F.floor(boundary * num_ngrams / num_entries).cast("int")
                for boundary in (index, index + 1)
            )
            return F.slice(part, start + 1, end - start + overlap)

        return F.transform(F.sequence(F.lit(0), num_entries - 1), slice_entry)

    parts = F.concat(
        F.array("terms"), F.filter(F.array(question, answer), needs_separate_entry)
    )
    entries = F.posexplode(F.flatten(F.transform(parts, split_into_entries))).alias(
        "piece", "terms"
    )
    return items.filter(F.size("terms") > 0).select("item", entries)


def _retrieval_threshold(rule: LeakRule) -> Column:
    """Compute an entry's minimum retrieval score from its ``terms`` and ``impacts``. Repeated terms count once."""
    length = rule.min_words_alone
    default_threshold = math.ceil(rule.min_score * SCORE_SCALE)

    def score_ngram(start: Column) -> Column:
        terms = F.array_distinct(F.slice("terms", start, length))
        return F.aggregate(
            terms, F.lit(0).cast("long"), lambda acc, term: acc + F.col("impacts")[term]
        )

    num_ngrams = F.size("terms") - length + 1
    min_ngram_score = F.when(
        num_ngrams > 0,
        F.array_min(F.transform(F.sequence(F.lit(1), num_ngrams), score_ngram)),
    )
    return F.least(min_ngram_score, F.lit(default_threshold))


def _build_postings(
    items: DataFrame, rule: LeakRule, workspace: Workspace
) -> DataFrame:
    """Build postings of ``item``, ``piece``, ``threshold``, ``term`` and BM25 ``impact``, using global statistics."""
    entries = _build_index_entries(items, rule)
    entry_terms = entries.select("item", "piece", F.explode("terms").alias("term"))
    term_freqs = workspace.store(entry_terms.groupBy("item", "piece", "term").count())
    num_entries, total_terms = term_freqs.agg(
        F.count_distinct("item", "piece"), F.sum("count")
    ).first()
    doc_freqs = workspace.store(
        term_freqs.groupBy("term").agg(F.count("*").alias("holders"))
    )

    entry_window = Window.partitionBy("item", "piece")
    tf = F.col("count")
    idf = F.log(1 + (num_entries - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    relative_length = F.sum(tf).over(entry_window) * num_entries / (total_terms or 1)
    weight = (
        idf
        * tf
        * (BM25_K1 + 1)
        / (tf + BM25_K1 * (1 - BM25_B + BM25_B * relative_length))
    )
    impact = F.ceil(
        SCORE_SCALE * F.col("weight") / F.sum("weight").over(entry_window)
    ).alias("impact")
    scored = (
        term_freqs.join(doc_freqs, "term")
        .withColumn("weight", weight)
        .select("item", "piece", "term", impact)
    )
    impacts = F.map_from_entries(F.collect_list(F.struct("term", "impact"))).alias(
        "impacts"
    )
    with_impacts = entries.join(
        scored.groupBy("item", "piece").agg(impacts), ["item", "piece"]
    )
    with_thresholds = with_impacts.withColumn("threshold", _retrieval_threshold(rule))
    return with_thresholds.select(
        "item", "piece", "threshold", F.explode("impacts").alias("term", "impact")
    )


class _NgramIndex:
    """Dictionary encoding of the items' n-grams of ``length`` terms, so that equal n-grams share an id."""

    def __init__(self, item_terms: np.ndarray, length: int):
        self.length = length
        self.known = pc.unique(self._spelled(item_terms)[1])
        self.of_items = self.numbered(item_terms)

    def _spelled(self, terms: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the start positions and binary encodings of the n-grams with no out-of-vocabulary terms."""
        oov_prefix_sums = lengths_to_offsets(terms < 0)
        starts = np.flatnonzero(
            oov_prefix_sums[self.length :] == oov_prefix_sums[: -self.length]
        )
        ngrams = terms.astype(np.int32)[starts[:, None] + np.arange(self.length)]
        return starts, pa.Array.from_buffers(
            pa.binary(4 * self.length), len(starts), [None, pa.py_buffer(ngrams)]
        )

    def numbered(self, terms: np.ndarray) -> np.ndarray:
        """Return the id of the n-gram starting at each position, or -1 if it does not occur in the items."""
        starts, ngrams = self._spelled(terms)
        ngram_ids = np.full(len(terms), -1)
        ngram_ids[starts] = to_int64_array(
            pc.index_in(ngrams, self.known).fill_null(-1)
        )
        return ngram_ids

    def within(self, ngram_ids: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the ids of the n-grams fully contained in the range ``[start, end)``."""
        return ngram_ids[start : max(start, end - self.length + 1)]


class _LeakSearcher:
    """Search index over a size-limited shard of the items, with their terms for the overlap check."""

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakRule):
        self.rule = rule
        self.vocabulary = pc.unique(postings["term"])
        entry_keys = np.stack(
            [
                to_int64_array(pc.index_in(postings["item"], items["item"])),
                to_int64_array(postings["piece"]),
            ]
        )
        (self.item_of_entry, _), entry_ids = np.unique(
            entry_keys, axis=1, return_inverse=True
        )
        self.index = BlockMaxIndex(
            self._numbered(postings["term"]),
            entry_ids.ravel(),
            to_int64_array(postings["impact"]),
        )
        self.thresholds = np.zeros(self.index.entry_count, np.int64)
        self.thresholds[entry_ids.ravel()] = to_int64_array(postings["threshold"])
        self.items = to_int64_array(items["item"])
        self.question_words = to_int64_array(items["question_words"])
        self.item_terms = self._numbered(pc.list_flatten(items["terms"]))
        self.item_offsets = lengths_to_offsets(
            to_int64_array(pc.list_value_length(items["terms"]))
        )
        self.short_runs = _NgramIndex(self.item_terms, rule.run_words)
        self.long_runs = _NgramIndex(self.item_terms, rule.min_words_alone)

    def _numbered(self, terms: pa.Array) -> np.ndarray:
        return to_int64_array(pc.index_in(terms, self.vocabulary).fill_null(-1))

    def _item_runs(self, ngram_index: _NgramIndex, item: int) -> np.ndarray:
        return ngram_index.within(
            ngram_index.of_items, self.item_offsets[item], self.item_offsets[item + 1]
        )

    def _found(
        self,
        ngram_index: _NgramIndex,
        item: int,
        ngram_ids: np.ndarray,
        spans: list[tuple[int, int]],
    ) -> np.ndarray:
        """Return a mask of the item's words covered by an n-gram that also occurs in one of the document spans."""
        doc_ngrams = np.concatenate(
            [ngram_index.within(ngram_ids, *span) for span in spans]
        )
        starts = np.flatnonzero(np.isin(self._item_runs(ngram_index, item), doc_ngrams))
        matched = np.zeros(self.item_offsets[item + 1] - self.item_offsets[item], bool)
        matched[starts[:, None] + np.arange(ngram_index.length)] = True
        return matched

    def _matches(self, chunk: pa.RecordBatch) -> Iterator[tuple]:
        words = split_terms(chunk["text"])
        stride = self.rule.stride
        vocab_size = len(self.vocabulary)
        terms = self._numbered(words.vocabulary)[words.codes]
        passages_per_doc = np.maximum(1, -(-words.counts // stride) - 1)
        doc_indices = lengths_to_parent_indices(passages_per_doc)
        doc_starts = words.offsets[doc_indices]
        doc_ends = words.offsets[doc_indices + 1]
        starts = doc_starts + stride * concat_ranges(0, passages_per_doc)
        span_starts = np.maximum(starts - stride, doc_starts)
        span_ends = np.minimum(starts + 3 * stride, doc_ends)
        short_ngrams = self.short_runs.numbered(terms)
        long_ngrams = self.long_runs.numbered(terms)

        term_prefix_sums = lengths_to_offsets(terms >= 0)
        ngram_prefix_sums = lengths_to_offsets(short_ngrams >= 0)
        counts = (
            term_prefix_sums[np.minimum(starts + 2 * stride, doc_ends)]
            - term_prefix_sums[starts]
        )
        # Skip passages with no item n-gram in or next to them: they cannot match a word, whatever they retrieve.
        counts[ngram_prefix_sums[span_ends] == ngram_prefix_sums[span_starts]] = 0
        pairs = np.sort(
            lengths_to_parent_indices(counts) * vocab_size
            + terms[terms >= 0][concat_ranges(term_prefix_sums[starts], counts)]
        )
        candidates = defaultdict(list)
        for passage, entry, score in self.index.search(
            *np.divmod(pairs[run_start_mask(pairs)], vocab_size), self.thresholds
        ):
            item, span_ngrams = self.item_of_entry[entry], self.short_runs.within(
                short_ngrams, span_starts[passage], span_ends[passage]
            )
            if not set(span_ngrams[span_ngrams >= 0].tolist()).isdisjoint(
                self._item_runs(self.short_runs, item).tolist()
            ):
                candidates[doc_indices[passage], item].append((passage, score))

        for (doc_index, item), hits in candidates.items():
            spans = [
                (span_starts[passage], span_ends[passage]) for passage in dict(hits)
            ]
            matched = self._found(self.short_runs, item, short_ngrams, spans)
            in_question, in_answer = (
                int(part.sum())
                for part in np.split(matched, [self.question_words[item]])
            )
            is_verbatim = bool(
                self._found(self.long_runs, item, long_ngrams, spans).any()
            )
            best_score = min(1.0, max(score for _, score in hits) / SCORE_SCALE)
            yield chunk["key"][doc_index].as_py(), self.items[
                item
            ], best_score, in_question, in_answer, is_verbatim

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 4 << 20):
            if rows := list(self._matches(chunk)):
                yield pa.record_batch(
                    [list(column) for column in zip(*rows, strict=True)],
                    MATCH_ARROW_SCHEMA,
                )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    words_per_index: int = 1_000_000,
) -> DataFrame:
    """Return one row for each item that a document retrieves and shares an n-gram with.

    The columns are the document's ``key``, ``item_id``, the best ``score``, the ratios ``question_overlap`` and
    ``answer_overlap`` (null for a part with no words), and the ``leaked`` flag.

    ``items`` has ``item_id``, ``question`` and ``answer``. Case and punctuation are ignored. Null texts are treated
    as empty, duplicate items count once, and the result is empty if either input is empty.
    Each task holds an index of at most about ``words_per_index`` words. A larger benchmark is sharded and searched
    in multiple passes over the corpus, which does not affect the scores.
    """
    spark = docs.sparkSession
    queries = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    items = keep(_tokenize_items(items))
    matches = spark.read.schema(MATCH_SCHEMA).parquet()
    with Workspace() as workspace:
        postings = workspace.store(_build_postings(items, rule, workspace))
        num_shards = math.ceil(
            items.agg(F.zeroifnull(F.sum(F.size("terms")))).first()[0] / words_per_index
        )
        for shard in range(num_shards):
            in_shard = F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard
            if len(shard_postings := postings.filter(in_shard).toArrow()):
                searcher = _LeakSearcher(
                    items.filter(in_shard).drop("item_id").toArrow(),
                    shard_postings,
                    rule,
                )
                matches = matches.union(
                    keep(queries.mapInArrow(searcher.search, MATCH_SCHEMA))
                )

    question_ratio = F.try_divide("in_question", "question_words")
    answer_ratio = F.try_divide("in_answer", "answer_words")
    num_matched = F.col("in_question") + F.col("in_answer")
    both_leaked = (F.least(question_ratio, answer_ratio) >= rule.min_overlap) & (
        num_matched >= rule.min_words
    )
    either_leaked = (F.greatest(question_ratio, answer_ratio) >= rule.min_overlap) & (
        num_matched >= rule.min_words_alone
    )
    is_leaked = both_leaked | either_leaked | F.col("verbatim")
    overlap_cols = [
        question_ratio.alias("question_overlap"),
        answer_ratio.alias("answer_overlap"),
        is_leaked.alias("leaked"),
    ]
    return (
        matches.distinct()
        .join(items.drop("terms"), "item")
        .select("key", "item_id", "score", *overlap_cols)
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Report contamination for every row of ``docs``, including duplicates.

    The columns are ``doc_id``, ``contaminated``, ``n_items`` (the number of leaked items), and the evidence for the
    highest-scoring leaked item, which is null for a clean document.
    """
    evidence_cols = ["item_id", "score", "question_overlap", "answer_overlap"]
    leaks = find_leaks(docs, items, rule).filter("leaked").groupBy("key")
    leaks = leaks.agg(
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("score"), *evidence_cols)).alias("best"),
    )
    return (
        docs.select("doc_id", document_key().alias("key"))
        .join(keep(leaks), "key", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            *(f"best.{name}" for name in evidence_cols),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that leak any item, preserving all columns."""
    contaminated_keys = (
        find_leaks(docs, items, rule).filter("leaked").select("key").distinct()
    )
    return exclude_documents(docs, document_key(), keep(contaminated_keys))
