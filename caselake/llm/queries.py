"""Named corpus queries. Each runs one operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.llm.corpus import text_or_empty
from caselake.llm.decontamination import contamination_report, split_question_answer
from caselake.llm.jaccard_join import SimilarityConfig, similarity_classes
from caselake.llm.mixing import assign_cyclic_weights, plan_mix
from caselake.llm.quality_rules import evaluate_quality
from caselake.llm.sharding import assign_shards
from caselake.llm.substring_dedup import remove_repeated_passages
from caselake.llm.toxicity import score_toxicity, train_toxicity_model
from caselake.llm.url_filter import ALLOW, BLOCK, classify_urls
from caselake.runtime import new_scratch_path

# Crawl policy rules as (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
TOXIC_FROM = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return similarity_classes(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the evidence for its best match."""
    benchmark_items = split_question_answer(read_table(spark, data_dir, "benchmark"))
    return contamination_report(
        read_table(spark, data_dir, "documents"), benchmark_items
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when passages of 50 bytes or more are kept only in their earliest document."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes the base rule and its language's certified cutoffs."""
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    ).documents
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *signal_columns, "base_failed", "kept", failed_rules
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, using 16 shards balanced by row count."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"))
    text_bytes = text_or_empty().cast("binary")
    size = (F.length(text_bytes).cast("long") + 1).alias("size")
    checksum = F.crc32(text_bytes).alias("text_crc32")
    balance_mode = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", size, checksum, balance_mode, "shard", "slot", grown_shard
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a quarter of the ids for evaluation."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching crawl policy rule and verdict. Unmatched pages are allowed."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to a mix of 150% of the corpus, using no word more than twice."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")
