"""Pipeline that turns raw documents into shuffled training shards.

Each stage receives the previous stage's full output, read back from Parquet in the shared directory. All stages
preserve the input columns, and the last adds ``shard`` and ``slot``. Empty input produces empty output. See the
operator docstrings for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from caselake.llm.decontamination import drop_contaminated, split_question_answer
from caselake.llm.jaccard_join import drop_near_duplicates
from caselake.llm.mixing import assign_cyclic_weights, mix_documents
from caselake.llm.quality_rules import drop_low_quality
from caselake.llm.queries import SOURCE_WEIGHTS, read_table
from caselake.llm.sharding import assign_shards
from caselake.llm.work import Workspace, keep


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and those that fail their language's certified thresholds."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each cluster of exact and near duplicates (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return drop_contaminated(
        docs, split_question_answer(read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, including null, to their target weights. Each document appears zero, one or two times."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the rows into 16 shards. Each copy of a document gets its own slot."""
    return assign_shards(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also hold ``labels`` and ``benchmark``."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
