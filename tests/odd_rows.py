"""Edge-case rows to add to the sample extracts. All rows, including the malformed text, are synthetic."""

from datetime import datetime, timedelta

from caselake.records import (
    FLAG_COLUMNS,
    RECORD_COLUMNS,
    SERVICE_COLUMNS,
    STRATUM_COLUMNS,
)
from tests.support import (
    CSV_HEADER,
    csv_line,
    to_csv_text,
    record,
    silver_record,
    zip_bytes,
)

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
NULL_RECORD = dict.fromkeys(RECORD_COLUMNS)

# This local time falls in the hour skipped by the US daylight saving time transition.
DST_GAP_TIMESTAMP = datetime(2022, 3, 13, 2, 30)


def make_revision(
    revision_id: int,
    changed_at: datetime | None,
    payload: dict,
    withdrawn=False,
    delay=timedelta(0),
) -> dict:
    timestamps = {
        "changed_at": changed_at,
        "received_at": (changed_at or DST_GAP_TIMESTAMP) + delay,
    }
    return {"revision_id": revision_id, **timestamps, "withdrawn": withdrawn, **payload}


def _file(file_id: int, first_line_no: int, *lines: str) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": first_line_no + 2 * n, "line_text": line}
        for n, line in enumerate(lines)
    ]


def _make_health_days_row(caseid: int | None, *values: str | None) -> dict:
    return dict(
        zip(
            ("caseid", "menhlth", "phyhlth", "poorhlth"), (caseid, *values), strict=True
        )
    )


EDGE_CASE_ROWS = {
    "case_records": [
        NULL_RECORD,
        {**NULL_RECORD, "age": 1},
        {**NULL_RECORD, "educ": 1},
        *[record(1)] * 3,
        record(1, age=None),
        record(1, age=-9, statefip=2),
        record(2, statefip=777),
        record(
            3, year=INT_MIN, statefip=INT_MIN, gender=INT_MAX, mh1=14, division=None
        ),
        record(4, statefip=888, division=2),
        record(5, statefip=888, region=2),
        record(None, mh1=None, nummhs=None),
    ],
    "silver_cases": [
        {**NULL_RECORD, "split": "testing"},
        *(silver_record(1, split) for split in ("training", "training", "validation")),
        silver_record(2, "testing", statefip=2, mh1=2),
        silver_record(
            2, age=INT_MAX, year=INT_MAX, **dict.fromkeys(SERVICE_COLUMNS, INT_MAX)
        ),
        silver_record(3, age=INT_MIN, year=INT_MIN, **dict.fromkeys(FLAG_COLUMNS, 1)),
        silver_record(
            4,
            gender="Female",
            race="",
            ethnic="a=b%20:c",
            marstat="007",
            employ="Größe ≥ 1",
        ),
        silver_record(5, gender="Female ", employ="working"),
        silver_record(6, gender="female", race=None, mh1=99),
        silver_record(None, "validation", **dict.fromkeys(STRATUM_COLUMNS)),
    ],
    "csv_lines": [
        *_file(
            901,
            7,
            CSV_HEADER.lower(),
            csv_line(
                record(
                    2**63, age=2**31, educ="+007", race='""', gender='"2"', mh1='"1,2"'
                )
            ),
            csv_line(record(2**63 - 1, age=INT_MIN)),
            csv_line(record(7, sub='"say ""1"", 2"', sap="1\\")),
            csv_line(record(8, year="#1", nummhs="-0", detnlf="1e400")) + ",",
            csv_line(record(9, region='"' + "long, remark " * 900 + '"')),
            "," * 39,
            csv_line(record(13)) + ",more" * 25_000,
            "\t",
            "  ",
            CSV_HEADER,
        ),
        *_file(902, 1, '\ufeff"CaseId", AGE ,age,remark', "10,3,4,x", "11", ",,,,,,"),
        *_file(903, 1, CSV_HEADER),
        *_file(904, 1, "", csv_line(record(12))),
    ],
    "zip_archives": [
        {
            "archive_id": 901,
            "file_name": "a b#1.zip",
            "zip_bytes": zip_bytes({"x/Ü.CsV": to_csv_text([record(1)])}),
        },
        {"archive_id": 902, "file_name": "a b#1.zip", "zip_bytes": b""},
        {"archive_id": 903, "file_name": "_none.zip", "zip_bytes": zip_bytes({})},
    ],
    "case_revisions": [
        *[
            make_revision(
                90_001,
                DST_GAP_TIMESTAMP,
                record(1, statefip=3),
                withdrawn=None,
                delay=timedelta(hours=24),
            )
        ]
        * 2,
        make_revision(
            90_002,
            DST_GAP_TIMESTAMP,
            record(1, statefip=3),
            delay=timedelta(hours=24, microseconds=1),
        ),
        make_revision(90_003, None, record(1, statefip=4)),
        make_revision(
            90_004,
            DST_GAP_TIMESTAMP,
            {**NULL_RECORD, "caseid": 2},
            withdrawn=True,
            delay=timedelta(seconds=-1.5),
        ),
        make_revision(
            90_005, DST_GAP_TIMESTAMP - timedelta(days=1), record(2, statefip=777)
        ),
        make_revision(90_006, None, record(6, statefip=None)),
        make_revision(90_007, DST_GAP_TIMESTAMP, record(None)),
    ],
    "health_days": [
        *[_make_health_days_row(1, " 7 ", "+30.0", "30.01")] * 2,
        _make_health_days_row(1, "7", "-0", "1."),
        _make_health_days_row(2, "\t3", ".5", "3\n"),
        _make_health_days_row(2, "٣", "10d", "0.0001"),
        _make_health_days_row(None, "1", None, ""),
    ],
}
