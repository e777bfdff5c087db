"""Explicit schemas for the stored tables and the service's JSON documents. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
INSTANT = TimestampType()
ANY = VariantType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ID = _struct(id=TEXT)
ID_AND_NAME = _struct(id=TEXT, name=TEXT)
ASSIGNEE = _struct(id=LONG, username=TEXT)
MEMBER = _struct(user=_struct(id=LONG, username=TEXT, email=TEXT))

# Service document schemas. An entry's task is an ID_AND_NAME object, or BLOCKED_TASK when access is denied.
BLOCKED_TASK = "0"
TEAM_DOCUMENT = _struct(id=TEXT, members=ArrayType(MEMBER))
ENTRY_DOCUMENT = _struct(
    id=TEXT,
    task=ANY,
    description=TEXT,
    start=TEXT,
    end=TEXT,
    duration=TEXT,
    user=ASSIGNEE,
)
TASK_DOCUMENT = _struct(
    id=TEXT, name=TEXT, parent=TEXT, space=ID, folder=ID, list=ID_AND_NAME, err=TEXT
)

TABLES = {
    "time_entries": _struct(
        entry_pos=LONG,
        team_id=TEXT,
        fetched_at=INSTANT,
        time_id=TEXT,
        task=TEXT,
        time_description=TEXT,
        time_start=TEXT,
        time_end=TEXT,
        time_duration=TEXT,
        assignee=ASSIGNEE,
    ),
    "task_docs": _struct(
        doc_pos=LONG,
        task_key=TEXT,
        fetched_at=INSTANT,
        task_id=TEXT,
        task_name=TEXT,
        parent_id=TEXT,
        task_space=ID,
        task_folder=ID,
        task_list=ID_AND_NAME,
        err=TEXT,
    ),
    "rosters": _struct(
        account_id=LONG, fetched_at=INSTANT, teams=ArrayType(TEAM_DOCUMENT)
    ),
    "report_requests": _struct(
        request_id=LONG,
        account_id=LONG,
        requested_at=INSTANT,
        start_text=TEXT,
        end_text=TEXT,
        member_choice=TEXT,
        time_zone=TEXT,
        lang=TEXT,
    ),
    "entry_payloads": _struct(
        run_id=LONG,
        team_id=TEXT,
        from_ms=LONG,
        to_ms=LONG,
        assignees=TEXT,
        fetched_at=INSTANT,
        http_status=INT,
        body=TEXT,
    ),
    "task_payloads": _struct(run_id=LONG, fetched_at=INSTANT, body=TEXT),
    "team_payloads": _struct(
        response_id=LONG,
        account_id=LONG,
        fetched_at=INSTANT,
        http_status=INT,
        body=TEXT,
    ),
}


def table_ddl(table_name: str) -> str:
    """Return a stored table's schema as DDL. Unlike `StructType.toDDL`, this needs no active SparkSession."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in TABLES[table_name]
    )
