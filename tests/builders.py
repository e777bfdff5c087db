"""Build small source tables for tests. All people, addresses and texts in the tests are synthetic."""

from __future__ import annotations

import json
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hourloom.sources.schemas import TABLES

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR
ZONE = "America/Sao_Paulo"
FETCHED_AT = datetime(2019, 3, 10, tzinfo=UTC)

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at(local_time: str, zone: str = ZONE) -> int:
    """Convert a wall-clock time in `zone` to epoch milliseconds."""
    return round(
        datetime.fromisoformat(local_time).replace(tzinfo=ZoneInfo(zone)).timestamp()
        * 1000
    )


def task_json(task_id, name="Design") -> str:
    return json.dumps(
        {"id": task_id, "name": name}, ensure_ascii=False, separators=(",", ":")
    )


def entry(
    pos, start, duration=HOUR, user=(1, "Ana"), task_id="t1", **overrides
) -> dict:
    """Build a `time_entries` row; `start` is a wall-clock time or epoch milliseconds."""
    start_ms = at(start) if isinstance(start, str) else start
    return {
        "entry_pos": pos,
        "team_id": "T1",
        "fetched_at": FETCHED_AT,
        "time_id": f"e{pos}",
        "task": task_json(task_id),
        "time_description": "",
        "time_start": str(start_ms),
        "time_end": str(start_ms + duration),
        "time_duration": str(duration),
        "assignee": user and {"id": user[0], "username": user[1]},
        **overrides,
    }


def doc(pos, task_id, project="Alpha", list_id="l1", **overrides) -> dict:
    """Build a `task_docs` row."""
    return {
        "doc_pos": pos,
        "task_key": task_id,
        "fetched_at": FETCHED_AT,
        "task_id": task_id,
        "task_space": {"id": "s1"},
        "task_folder": {"id": "f1"},
        "task_list": {"id": list_id, "name": project},
        **overrides,
    }


def response(run_id, day: str, entries) -> dict:
    """Build an `entry_payloads` row from `entry` rows: the API response for user 1 on one local day."""
    items = [
        {"task": json.loads(row["task"]), "user": row["assignee"]}
        | {
            name: row[f"time_{name}"]
            for name in ("id", "description", "start", "end", "duration")
        }
        for row in entries
    ]
    request = {
        "run_id": run_id,
        "team_id": "T1",
        "from_ms": at(day),
        "to_ms": at(day) + DAY - 1,
        "assignees": "1",
    }
    return {
        **request,
        "fetched_at": FETCHED_AT,
        "http_status": 200,
        "body": json.dumps({"data": items}),
    }


def team(team_id, *users) -> dict:
    """Build a roster team from (id, name) or (id, name, email) user tuples."""
    return {
        "id": team_id,
        "members": [
            {"user": dict(zip(("id", "username", "email"), user))} for user in users
        ],
    }


def roster(account_id, *teams) -> dict:
    return {"account_id": account_id, "fetched_at": FETCHED_AT, "teams": list(teams)}


def arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def frame(spark, name: str, rows):
    """Create a DataFrame from rows, using the named source table's schema."""
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def add_file(folder, name: str, rows) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_tables(folder, **tables) -> str:
    """Write all source tables to `folder` and return its path; omitted tables are written empty."""
    for name in TABLES:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def collect_sorted(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
