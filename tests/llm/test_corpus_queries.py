"""Test the named corpus queries and the end-to-end pipeline on the sample tables."""

import hashlib
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from caselake.llm import queries
from caselake.llm.__main__ import main
from caselake.llm.expected_sql import URL_VERDICTS
from caselake.llm.sharding import assign_shards
from caselake.llm.work import WRITE_SETTINGS
from tests.llm.support import (
    reference_duplicate_clusters,
    to_multiset,
    documents,
    reference_substring_dedup,
    split_words,
)


def _rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(sample_data):
    return _rows(sample_data, "documents", "doc_id", "text")


def test_near_duplicate_classes(spark, sample_data, texts):
    expected = [row[:3] for row in reference_duplicate_clusters(texts, 3, "0.9")]
    assert to_multiset(
        queries.near_duplicate_classes(spark, sample_data)
    ) == to_multiset(expected)


def test_benchmark_leaks(spark, sample_data, texts):
    items = _rows(sample_data, "benchmark", "text")
    expected = [
        (doc_id, any(item in text for (item,) in items)) for doc_id, text in texts
    ]
    assert to_multiset(
        queries.benchmark_leaks(spark, sample_data).select("doc_id", "contaminated")
    ) == to_multiset(expected)


def test_repeated_passages(spark, sample_data, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_substring_dedup(texts, 50)
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_data)) == to_multiset(
        expected
    )


def test_quality_verdicts_via_cli(spark, sample_data, tmp_path):
    main(
        [
            "quality_verdicts",
            "--data",
            sample_data,
            "--output",
            str(tmp_path / "verdicts.parquet"),
        ]
    )
    labels = dict(_rows(sample_data, "labels", "doc_id", "quality"))
    verdicts = _rows(str(tmp_path), "verdicts", "doc_id", "base_failed", "kept")
    confusion = to_multiset(
        (labels.get(doc_id), kept)
        for doc_id, base_failed, kept in verdicts
        if not base_failed
    )
    assert (
        confusion[1, False] <= 0.05 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )


def test_shard_assignments(spark, sample_data, texts):
    actual_df = queries.shard_assignments(spark, sample_data).drop("shard", "slot")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert to_multiset(actual_df) == to_multiset(expected)
    assert all(spark.conf.get(key, None) is None for key in WRITE_SETTINGS)


def test_shard_assignments_match_sharding_full_documents(spark, sample_data):
    columns = ["doc_id", "shard", "slot"]
    sharded_df = assign_shards(queries.read_table(spark, sample_data, "documents"))
    assert to_multiset(
        queries.shard_assignments(spark, sample_data).select(*columns)
    ) == to_multiset(sharded_df.select(*columns))


def test_toxicity_scores_on_held_out_labels(spark, sample_data):
    labels = dict(_rows(sample_data, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, sample_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    confusion = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.75
    )


def test_url_verdicts(spark, sample_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_data}/pages.parquet").create_view("pages")
    assert to_multiset(queries.url_verdicts(spark, sample_data)) == to_multiset(
        connection.execute(URL_VERDICTS).fetchall()
    )


def test_pipeline_applies_every_stage(spark, sample_data, tmp_path):
    table = pq.read_table(f"{sample_data}/documents.parquet")
    table = pa.concat_tables(
        [table, table[:50], pa.Table.from_pylist([{}, {"text": ""}], table.schema)]
    )
    pq.write_table(
        table.append_column("key", table["lang"]), tmp_path / "documents.parquet"
    )
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_data}/{name}.parquet"), tmp_path / f"{name}.parquet"
        )

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [*table.column_names, "key", "shard", "slot"]
    doc_counts = to_multiset(result_df.select("doc_id", "text"))
    assert set(doc_counts.values()) == {1, 2} and len(doc_counts) > len(table) / 2
    assert all(len(split_words(text)) >= 50 for _, text in doc_counts)
    assert all(
        n_links == 0
        for *_, n_links in reference_duplicate_clusters(list(doc_counts), 5, "0.8")
    )
    assert not any(
        item in text
        for (item,) in _rows(sample_data, "benchmark", "text")
        for _, text in doc_counts
    )
    assert to_multiset(result_df.select("slot", "shard")) == to_multiset(
        divmod(position, 16) for position in range(doc_counts.total())
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, sample_data, stage):
    docs = documents(spark, [], "lang string, source string")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, sample_data)
    assert (result_df.drop("shard", "slot").columns, result_df.collect()) == (
        docs.columns,
        [],
    )
