"""Case record schemas, column groups and split names."""

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from caselake.schemas import load_packaged_schema, with_string_columns

RECORD_SCHEMA = load_packaged_schema("record_schema")
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)

# Sentinel that states report for an unknown value. It is a regular value, not a null.
UNKNOWN_CODE = -9

# Decoded to labels in silver. Together they define a record's stratum.
STRATUM_COLUMNS = ("gender", "race", "ethnic", "marstat", "employ")

# 1 = served, 2 = not served.
SERVICE_COLUMNS = tuple(name for name in RECORD_COLUMNS if name.endswith("service"))

# The k-th flag is 1 when any diagnosis column contains code k.
FLAG_COLUMNS = tuple(name for name in RECORD_COLUMNS if name.endswith("flg"))
DIAGNOSIS_COLUMNS = ("mh1", "mh2", "mh3")

# Records are delivered in batches, one per reporting year and state.
DELIVERY_COLUMNS = ("year", "statefip")

# Survey responses: number of days in the last 30 with poor mental health, poor physical health and limited activity.
HEALTH_DAY_COLUMNS = ("menhlth", "phyhlth", "poorhlth")
MAX_HEALTH_DAYS = 30

TRAINING, TESTING, VALIDATION = SPLITS = ("training", "testing", "validation")

# A decoded record plus its split name.
SILVER_CASE_SCHEMA = with_string_columns(RECORD_SCHEMA, STRATUM_COLUMNS).add(
    "split", StringType()
)

# A change event (correction, late-arriving case or withdrawal): event time, arrival time and the full new record.
REVISION_SCHEMA = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("withdrawn", BooleanType()),
        *RECORD_SCHEMA,
    ]
)
