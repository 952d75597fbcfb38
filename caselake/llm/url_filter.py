"""URL allowlist and blocklist filtering without joining pages to rules. Uses only built-in DataFrame functions.

A URL has only a few candidate keys, each a suffix of its host followed by a prefix of its path. The candidate keys
of all pages form the key universe. A Bloom filter cascade over that universe gives an exact test for which keys
have a rule, and a second cascade over the rule keys identifies the block rules. Pages are then classified without
a shuffle, so host skew has no effect.

Most hosts have no rule below the root path. A third cascade, over the host suffixes of all pages, identifies those
that do, and longer path prefixes are generated only for them. This keeps a rule list with many different path
lengths from multiplying the candidate keys of every page.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.llm.bloom_cascade import BloomCascade
from caselake.llm.corpus import long_array_literal, text_or_empty
from caselake.llm.work import Workspace, keep
from caselake.runtime import collect_config_rows

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Maximum path length of a rule that applies to an entire host.
ROOT_PATH_LENGTH = len("/")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, UPPER_CASE, UPPER_CASE.lower())


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one row per rule ``key`` with ``blocks``, ``host``, ``depth`` (host labels), ``reach`` (path length)."""
    verdict = F.col("verdict")
    is_block = F.when(verdict.isin(ALLOW, BLOCK), verdict == BLOCK).otherwise(
        F.raise_error(f"The verdict of a rule must be '{ALLOW}' or '{BLOCK}'")
    )
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    )
    return (
        rules.filter(
            F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(r"\A(/|\z)")
        )
        .groupBy(
            F.concat("host", "path").alias("key"),
            "host",
            F.size(F.split("host", r"\.")).alias("depth"),
            F.length("path").alias("reach"),
        )
        .agg(F.bool_or(is_block).alias("blocks"))
    )


def _collect_distinct_lengths(rule_keys: DataFrame, name: str) -> list[int]:
    return sorted(
        length
        for (length,) in collect_config_rows(
            rule_keys.select(name).distinct(), "list of rule lengths"
        )
    )


def _host_suffixes(rule_keys: DataFrame) -> Column:
    """Return the suffixes of ``host`` that have the same number of labels as some rule's host."""

    def get_suffix(depth: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth.cast("int")
        )

    return F.array_distinct(
        F.transform(
            long_array_literal(_collect_distinct_lengths(rule_keys, "depth")),
            get_suffix,
        )
    )


def _candidate_keys(
    rule_keys: DataFrame, suffixes: Column, all_suffixes: DataFrame
) -> Column:
    """Return the keys that could match ``host`` and ``path``, as structs that sort by ascending precedence."""
    path_lengths = _collect_distinct_lengths(rule_keys, "reach")
    path_rule_hosts = rule_keys.filter(F.col("reach") > ROOT_PATH_LENGTH).select(
        F.col("host").alias("key")
    )
    host_cascade = BloomCascade.of(path_rule_hosts, all_suffixes)
    root_lengths = long_array_literal(
        length for length in path_lengths if length <= ROOT_PATH_LENGTH
    )
    prefix_lengths = F.filter(
        long_array_literal(path_lengths),
        lambda length: length <= F.octet_length("path"),
    )

    def build_host_keys(host: Column) -> Column:
        def build_candidate(path_length: Column) -> Column:
            key = F.concat(host, F.left("path", path_length.cast("int")))
            return F.struct(
                F.length(key).alias("length"),
                F.length(host).alias("host_length"),
                key.alias("key"),
            )

        return F.transform(
            F.when(host_cascade.contains(host), prefix_lengths).otherwise(root_lengths),
            build_candidate,
        )

    return F.flatten(F.transform(suffixes, build_host_keys))


def _best_matching_rule(
    candidates: Column, rule_cascade: BloomCascade, block_cascade: BloomCascade
) -> Column:
    matches = F.filter(
        candidates, lambda candidate: rule_cascade.contains(candidate["key"])
    )
    return F.array_max(
        F.transform(
            matches,
            lambda rule: rule.withField("blocks", block_cascade.contains(rule["key"])),
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = 2_000_000,
) -> DataFrame:
    """Return ``pages`` with the ``host`` and ``path`` parsed from ``url``, the matching ``rule`` and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its
    path is a prefix of the page's path; a null path matches any path. The longest rule takes precedence, with ties
    broken by the longer host. A rule listed with both verdicts blocks, and a rule without a host never matches. If
    no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks '://' has an empty
    host and path. All rows are returned, including duplicates, and existing columns with the same names as the four
    output columns are replaced.

    The cascades are exact only for the pages they were built from, so ``pages`` must not change while the result is
    being read. Each cascade uses at most 4 bytes per rule in each task. Lists with more than ``rules_per_cascade``
    rules are applied in batches of about that size, which does not affect the result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default must be '{ALLOW}' or '{BLOCK}'")
    host, path = (
        F.regexp_extract(text_or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("page"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    with Workspace() as workspace:
        rule_keys = workspace.store(_build_rule_keys(rules))
        suffixes = _host_suffixes(rule_keys)
        all_suffixes = workspace.store(
            parsed.select(F.explode(suffixes).alias("key")).distinct()
        )
        num_batches = max(1, math.ceil(rule_keys.count() / rules_per_cascade))
        classified = parsed
        for batch_index in range(num_batches):
            batch = rule_keys.filter(
                F.pmod(F.xxhash64("key"), F.lit(num_batches)) == batch_index
            )
            candidates = _candidate_keys(batch, suffixes, all_suffixes)
            universe = parsed.select(F.explode(candidates["key"]).alias("key"))
            best_match = _best_matching_rule(
                candidates,
                BloomCascade.of(batch, universe),
                BloomCascade.of(batch.filter("blocks"), batch),
            )
            classified = (
                keep(classified).withColumn("fit", F.greatest("fit", best_match))
                if batch_index
                else classified.withColumn("fit", best_match)
            )
    verdict = (
        F.when(F.isnull("fit"), default)
        .when(F.col("fit.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return classified.select(
        "page.*",
        "host",
        "path",
        F.col("fit.key").alias("rule"),
        verdict.alias("verdict"),
    )
