"""Column expressions that derive outcomes from silver records. Unknown outcomes are always null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caselake.functions.cells import to_number
from caselake.records import MAX_HEALTH_DAYS

EMPLOYMENT_CLASSES = ("working", "jobless", "outside")


def _encode_yes_no(name: str, yes: list[int], no: list[int]) -> Column:
    return F.when(F.col(name).isin(yes), 1).when(F.col(name).isin(no), 0)


def employment_class() -> Column:
    """Map the decoded ``employ`` label to one of ``EMPLOYMENT_CLASSES``."""
    label = F.col("employ")
    return (
        F.when(label.startswith("Working"), "working")
        .when(label == "Jobless", "jobless")
        .when(label == "Outside the workforce", "outside")
    )


def working() -> Column:
    return (employment_class() == "working").cast("int")


def housed() -> Column:
    return _encode_yes_no("livarag", yes=[2, 3], no=[1])


def homeless() -> Column:
    return 1 - housed()


def seriously_ill() -> Column:
    return _encode_yes_no("smised", yes=[1, 2], no=[3])


def received_service(service: str) -> Column:
    return _encode_yes_no(service, yes=[1], no=[2])


def parse_reported_days(name: str) -> Column:
    """Parse a questionnaire answer as a day count; null unless it is a number from 0 to ``MAX_HEALTH_DAYS``."""
    days = to_number(F.col(name))
    return F.when(days.between(0, MAX_HEALTH_DAYS), days)


POSITIVE_OUTCOMES = {"working": working, "housed": housed}
