"""Build the gold feature tables from silver, refresh them incrementally, and join them into a case-level view."""

import json
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.plans.datasets import GOLD_DATASETS, OUTCOMES
from caselake.plans.lake import GOLD, Lake
from caselake.records import SPLITS
from caselake.runtime import cached, run_concurrently, record_job_config
from caselake.version import __version__

ALL_DATASETS = tuple(GOLD_DATASETS)

# Below this size, opening a file once per dataset costs more than caching its rows.
CACHED_FILE_BYTES = 32 << 10

# Matches the task prefix and file counter suffix of a part file name. Stripping them leaves the unique write ID.
_TASK_AND_COUNTER = r"^part-\d+-|[.-]c\d{3,}\..*$"


def write_gold(
    lake: Lake,
    silver: Mapping[str, DataFrame],
    datasets: Sequence[str] = ALL_DATASETS,
    stamp: str | None = None,
) -> None:
    """Overwrite the given gold datasets for each split in ``silver``."""
    tables = {
        (dataset, split): lake.gold(dataset, split)
        for dataset, split in product(datasets, silver)
    }

    def write_table(table_key: tuple[str, str]) -> None:
        dataset, split = table_key
        tables[table_key].overwrite(GOLD_DATASETS[dataset].build(silver[split]), stamp)

    run_concurrently(lake.spark, write_table, tables)


class _SilverSplitSnapshot:
    """Snapshot of a silver split and its file count per write ID. A completed write can lose files but never
    gains any, so these counts are enough to detect exactly whether files were added or removed.
    """

    def __init__(self, lake: Lake, split: str):
        self.lake, self.split = lake, split
        lake.silver(split).finish_pending()
        self.rows = lake.silver(split).read()
        self.files = Counter(
            re.sub(_TASK_AND_COUNTER, "", uri.rpartition("/")[2])
            for uri in self.rows.inputFiles()
        )
        self.stamp = json.dumps(
            {"version": __version__, "files": self.files}, sort_keys=True
        )

    def build(self, datasets: Sequence[str]) -> None:
        # With column pruning, one scan per dataset is faster than caching unless file-open overhead dominates.
        if len(datasets) > 1 and self.lake.silver(self.split).is_fragmented():
            is_small_file = F.col("_metadata.file_size") < CACHED_FILE_BYTES
            with cached(self.rows.filter(is_small_file)) as cached_df:
                write_gold(
                    self.lake,
                    {self.split: self.rows.filter(~is_small_file).union(cached_df)},
                    datasets,
                    self.stamp,
                )
        else:
            write_gold(self.lake, {self.split: self.rows}, datasets, self.stamp)

    def catch_up(self, dataset: str) -> str:
        """Append new rows to a gold table unless it needs a full rebuild, and return the refresh action."""
        table = self.lake.gold(dataset, self.split)
        if (stamp := table.stamp()) == self.stamp:
            return "current"
        last_build = json.loads(stamp) if stamp.startswith("{") else {}
        if (
            last_build.get("version") != __version__
            or not last_build["files"].items() <= self.files.items()
        ):
            return "rewritten"
        is_new_file = ~F.regexp_replace(
            "_metadata.file_name", _TASK_AND_COUNTER, ""
        ).isin(list(last_build["files"]))
        if dataset == OUTCOMES:
            old_ages_df = table.read().select("age")
            new_ages_df = self.rows.filter(is_new_file).select("age")
            if (
                len(
                    {
                        df.agg(F.min("age"), F.max("age")).first()
                        for df in (old_ages_df, old_ages_df.union(new_ages_df))
                    }
                )
                > 1
            ):
                return "rewritten"
        table.append(
            GOLD_DATASETS[dataset].build(self.rows, only=is_new_file), self.stamp
        )
        return "appended"


def build_gold(
    lake: Lake, datasets: Sequence[str] = ALL_DATASETS, splits: Sequence[str] = SPLITS
) -> None:
    """Overwrite the selected gold tables from the stored silver splits. Other tables are left unchanged."""
    snapshots = run_concurrently(
        lake.spark, lambda split: _SilverSplitSnapshot(lake, split), set(splits)
    )
    with record_job_config(lake.spark):
        run_concurrently(
            lake.spark, lambda snapshot: snapshot.build(datasets), snapshots
        )


def refresh_gold(lake: Lake) -> dict[tuple[str, str], str]:
    """Incrementally refresh gold from silver and return the action taken for each table.

    Each gold table records the silver files it has processed, so the refresh is idempotent and resumable:

    - 'current': the split's files are unchanged, so the table is skipped;
    - 'appended': the split has only gained files, and their rows were appended;
    - 'rewritten': a file was removed, new rows changed the age normalization bounds, or a write was interrupted.
    """

    def refresh_split(split: str) -> dict[tuple[str, str], str]:
        snapshot = _SilverSplitSnapshot(lake, split)
        actions = dict(
            zip(
                ALL_DATASETS,
                run_concurrently(lake.spark, snapshot.catch_up, ALL_DATASETS),
                strict=True,
            )
        )
        snapshot.build(
            [dataset for dataset, action in actions.items() if action == "rewritten"]
        )
        return {(dataset, split): action for dataset, action in actions.items()}

    with record_job_config(lake.spark):
        return reduce(or_, run_concurrently(lake.spark, refresh_split, SPLITS))


def build_case_view(lake: Lake) -> DataFrame:
    """Join the four gold datasets for each case that has exactly one row in its split.

    Rows with a duplicate case ID cannot be matched one-to-one, so each dataset drops them before the join. That
    aggregation also co-partitions the datasets, so the joins need no additional shuffle. The raw veteran code
    from the outcome table is exposed as ``veteran_code``.
    """
    join_keys = ["caseid", "split"]

    def load_unique_cases(dataset: str) -> DataFrame:
        df = lake.load_all_splits(GOLD, dataset).filter(F.col("caseid").isNotNull())
        if dataset == OUTCOMES:
            df = df.drop("age").withColumnRenamed("veteran", "veteran_code")
        value_aggs = (
            F.max(name).alias(name) for name in df.columns if name not in join_keys
        )
        return (
            df.groupBy(*join_keys)
            .agg(F.count("*").alias("_rows"), *value_aggs)
            .filter(F.col("_rows") == 1)
            .drop("_rows")
        )

    joined_df = reduce(
        lambda left, right: left.join(right, join_keys),
        map(load_unique_cases, ALL_DATASETS),
    )
    return joined_df.select("split", *joined_df.drop("split").columns)
