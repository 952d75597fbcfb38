"""Co-occurrence of disorders and the associated outcomes.

The 13 flags allow at most 8,192 patterns. Rows are pre-aggregated by pattern, so the cost of enumerating pairs
and subsets does not grow with the input size.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.outcomes import homeless, seriously_ill, received_service
from caselake.functions.rows import has_bit, is_one, decode_bitmask, encode_bitmask
from caselake.functions.statistics import to_exact_decimal, sum_where
from caselake.records import FLAG_COLUMNS, SERVICE_COLUMNS
from caselake.runtime import literal_table


def aggregate_flag_patterns(cases: DataFrame, *aggregates: Column) -> DataFrame:
    """Group by ``pattern``, a bitmask over ``FLAG_COLUMNS``, and compute ``row_count`` plus any extra aggregates."""
    return cases.groupBy(encode_bitmask(FLAG_COLUMNS).alias("pattern")).agg(
        F.count("*").alias("row_count"), *aggregates
    )


def compute_pair_associations(cases: DataFrame) -> DataFrame:
    """Compute individual and joint row counts, lift and the phi coefficient for each pair of flags."""
    # Add a zero-count pattern so that every pair is reported even when the input is empty.
    patterns = aggregate_flag_patterns(cases).union(
        literal_table(cases.sparkSession, [(0, 0)], "pattern int, row_count bigint")
    )
    pairs = [list(pair) for pair in combinations(range(len(FLAG_COLUMNS)), 2)]
    pattern_pairs = patterns.withColumn("pair", F.explode(F.lit(pairs)))
    index_a = F.col("pair")[0]
    index_b = F.col("pair")[1]
    flag_names = F.lit(list(FLAG_COLUMNS))
    counts = pattern_pairs.groupBy(
        F.get(flag_names, index_a).alias("flag_a"),
        F.get(flag_names, index_b).alias("flag_b"),
    ).agg(
        sum_where(has_bit("pattern", index_a)).alias("a_rows"),
        sum_where(has_bit("pattern", index_b)).alias("b_rows"),
        sum_where(has_bit("pattern", index_a) & has_bit("pattern", index_b)).alias(
            "both_rows"
        ),
        F.sum("row_count").alias("total"),
    )

    def multiply_exact(left: Column, right: Column) -> Column:
        return to_exact_decimal(left) * to_exact_decimal(right)

    a, b, both, total = map(F.col, ("a_rows", "b_rows", "both_rows", "total"))
    observed = multiply_exact(total, both)
    expected = multiply_exact(a, b)
    phi_denominator = F.sqrt(
        multiply_exact(a, total - a).cast("double")
        * multiply_exact(b, total - b).cast("double")
    )
    lift = F.try_divide(observed.cast("double"), expected.cast("double"))
    return counts.withColumns(
        {"lift": lift, "phi": F.try_divide(observed - expected, phi_denominator)}
    ).drop("total")


def compute_comorbidity_outcomes(cases: DataFrame) -> DataFrame:
    """Compute the rates of serious illness, hospital use and homelessness for each combination of disorders."""
    patterns = aggregate_flag_patterns(
        cases,
        F.avg(seriously_ill()).alias("serious_rate"),
        F.avg(received_service("sphservice")).alias("hospital_rate"),
        F.avg(homeless()).alias("homeless_rate"),
    )
    return patterns.select(
        decode_bitmask("pattern", FLAG_COLUMNS).alias("combination"), "*"
    ).drop("pattern")


def mine_association_rules(cases: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return association rules from a set of disorders to another disorder or service that meet ``min_support``."""
    items = [*FLAG_COLUMNS, *SERVICE_COLUMNS]
    patterns = aggregate_flag_patterns(
        cases, *(F.sum(is_one(item).cast("int")).alias(item) for item in items)
    )

    all_bits = F.lit([1 << bit for bit in range(len(FLAG_COLUMNS))])
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(F.col("pattern")) > 0)
    subsets = F.aggregate(
        set_bits,
        F.lit([0]),
        lambda acc, bit: F.concat(acc, F.transform(acc, lambda s: s + bit)),
    )
    antecedents = (
        patterns.withColumn("subset", F.explode(subsets))
        .groupBy("subset")
        .agg(
            F.sum("row_count").alias("subset_rows"),
            F.array(*map(F.sum, items)).alias("item_rows"),
        )
    )
    rules = antecedents.select(
        "subset", "subset_rows", F.posexplode("item_rows").alias("item", "rule_rows")
    )

    # The empty subset matches every row, so the maximum counts per item are the table-wide totals.
    item_window = Window.partitionBy("item")
    rules = rules.withColumns(
        {
            "total": F.max("subset_rows").over(item_window),
            "item_total": F.max("rule_rows").over(item_window),
        }
    )
    has_min_support = (F.col("rule_rows") > 0) & (
        F.col("rule_rows") / F.col("total") >= min_support
    )
    confidence = F.col("rule_rows") / F.col("subset_rows")
    return rules.filter(
        (F.col("subset") > 0) & ~has_bit("subset", F.col("item")) & has_min_support
    ).select(
        decode_bitmask("subset", FLAG_COLUMNS).alias("antecedent"),
        F.get(F.lit(items), "item").alias("consequent"),
        "rule_rows",
        confidence.alias("confidence"),
        (confidence * F.col("total") / F.col("item_total")).alias("lift"),
    )
