"""Service utilization reports by geography."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.functions.outcomes import received_service
from caselake.functions.rows import is_one, decode_bitmask, encode_bitmask
from caselake.functions.statistics import sum_over_group
from caselake.operators.counting import count_distinct_by_level
from caselake.records import DELIVERY_COLUMNS, SERVICE_COLUMNS

GEOGRAPHIC_LEVELS = {
    "nation": ("year",),
    "region": ("year", "region"),
    "division": ("year", "region", "division"),
    "state": ("year", "region", "division", "statefip"),
}

CASE_MIX_COLUMNS = ("year", "age", "gender", "mh1")


def count_service_users_by_area(cases: DataFrame) -> DataFrame:
    """Count distinct patients and distinct users of each service per year at each geographic level."""
    service_conditions = {
        f"{service.removesuffix('service')}_cases": is_one(service)
        for service in SERVICE_COLUMNS
    }
    conditions = {"case_count": F.lit(True), **service_conditions}
    return count_distinct_by_level(
        cases, "caseid", GEOGRAPHIC_LEVELS, "geo_level", conditions
    ).drop("row_count")


def count_service_combinations(cases: DataFrame) -> DataFrame:
    """Return the count and share of each combination of services used in each state."""
    counts = cases.groupBy(
        "statefip", encode_bitmask(SERVICE_COLUMNS).alias("used")
    ).agg(F.count("*").alias("row_count"))
    return counts.select(
        "statefip",
        decode_bitmask("used", SERVICE_COLUMNS).alias("mix"),
        F.bit_count("used").alias("services_used"),
        "row_count",
        (F.col("row_count") / sum_over_group("row_count", "statefip")).alias("share"),
    )


def compute_observed_vs_expected_use(
    cases: DataFrame, service: str = "sphservice"
) -> DataFrame:
    """Compare observed service use per year and state with the use expected from national rates for its case mix."""
    strata = (
        cases.filter(received_service(service).isNotNull())
        .groupBy(*CASE_MIX_COLUMNS, "statefip")
        .agg(
            F.count("*").alias("size"), F.sum(received_service(service)).alias("users")
        )
    )
    with_rates = strata.withColumn(
        "national_rate",
        sum_over_group("users", *CASE_MIX_COLUMNS)
        / sum_over_group("size", *CASE_MIX_COLUMNS),
    )
    state_totals = with_rates.groupBy(*DELIVERY_COLUMNS).agg(
        F.sum("size").alias("row_count"),
        F.sum("users").alias("observed"),
        F.sum(F.col("size") * F.col("national_rate")).alias("expected"),
    )
    return state_totals.withColumn("ratio", F.try_divide("observed", "expected"))
