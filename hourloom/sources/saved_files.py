"""Read saved JSON files into the schemas of the stored tables.

Two layouts are supported: raw service responses, and snapshots from earlier runs with one table row per line.
A file is either a single JSON document or JSON Lines, which lets Spark split large files. `lines` selects the
format; by default it is detected from the first line. Order matters (the first team, the last name seen), so documents
are ranked by file path and position in the file. An invalid document raises rather than being treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourloom.filesystem import exists
from hourloom.functions.columns import with_column_no_pushdown
from hourloom.operators.ordered import add_row_numbers
from hourloom.operators.tasks import number_documents
from hourloom.scratch import materialize
from hourloom.sources import payloads
from hourloom.sources.schemas import TABLES

_ORIGIN_COLUMNS = ["file", "block", "line"]
# Columns that are present in every snapshot row but never in a raw response.
_SNAPSHOT_MARKER_COLUMNS = {
    "rosters": ["account_id", "fetched_at"],
    "time_entries": ["entry_pos", "team_id", "fetched_at"],
    "task_docs": ["task_key", "fetched_at"],
}


def _is_json_lines(spark: SparkSession, path: str) -> bool:
    is_complete_json = F.json_array_length(
        F.concat(F.lit("["), "value", F.lit("]"))
    ).isNotNull()
    first_row = (
        spark.read.text(path)
        .filter(F.trim("value") != "")
        .select(is_complete_json)
        .first()
    )
    # Input with no lines is valid only if it is a successfully written empty snapshot.
    return first_row[0] if first_row else exists(spark, f"{path}/_SUCCESS")


def _read_documents(
    spark: SparkSession,
    path: str,
    lines: bool | None,
    table_name: str,
    validate: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the valid responses and the snapshot rows of `table_name`, each with origin columns and `snapshot`."""
    if lines is None:
        lines = _is_json_lines(spark, path)
    documents_df = spark.read.text(path, wholetext=not lines).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )
    schema = StructType(list(TABLES[table_name])).add("flaw", "string")
    parsed_row = F.from_json(
        "body",
        schema,
        {"columnNameOfCorruptRecord": "flaw", "maxStringLen": str(2**31 - 1)},
    )
    parsed_df = with_column_no_pushdown(
        validate(documents_df.filter(F.trim("body") != "") if lines else documents_df),
        "row",
        parsed_row,
    )
    is_snapshot_row = F.isnull("row.flaw") & ~F.col("reason").eqNullSafe("malformed")
    for name in _SNAPSHOT_MARKER_COLUMNS[table_name]:
        is_snapshot_row &= F.col("row")[name].isNotNull()
    layout_columns = {
        "row": F.when(is_snapshot_row, F.col("row")),
        "items": F.when(~is_snapshot_row, F.col("items")),
    }
    validated_df = materialize(parsed_df.withColumns(layout_columns).drop("body"))

    responses_df = validated_df.filter(F.isnull("row")).drop("row")
    if failure := payloads.filter_rejected(responses_df).first():
        raise ValueError(
            f"{failure['file']} holds an unusable document: {failure['reason']}"
        )
    # Spark returns no rows for a zero-byte file.
    if not lines and validated_df.count() < max(len(documents_df.inputFiles()), 1):
        raise ValueError(f"{path} is empty or includes an empty file")
    # Each response is its own snapshot, whereas table rows from all files in a directory form a single snapshot.
    parent_dir = F.left(
        "file", F.length("file") - F.length(F.substring_index("file", "/", -1))
    )
    snapshot_key = F.struct(
        parent_dir.alias("file"),
        *[F.lit(0).alias(name) for name in _ORIGIN_COLUMNS[1:]],
    )
    snapshot_rows_df = (
        validated_df.filter(F.col("row").isNotNull())
        .select(*_ORIGIN_COLUMNS, snapshot_key.alias("snapshot"), "row.*")
        .drop("flaw")
    )
    return (
        responses_df.withColumn("snapshot", F.struct(*_ORIGIN_COLUMNS)),
        snapshot_rows_df,
    )


def scan_teams(spark: SparkSession, path: str, lines: bool | None = None) -> DataFrame:
    """Read saved team listings as `rosters`. Listings have no account ID, so `account_id` is the document's rank."""
    responses_df, snapshot_rows_df = _read_documents(
        spark, path, lines, "rosters", payloads.check_team_responses
    )
    rosters_df = payloads.extract_rosters(responses_df, *_ORIGIN_COLUMNS, "fetched_at")
    rosters_df = rosters_df.unionByName(snapshot_rows_df.select(*rosters_df.columns))
    return add_row_numbers(rosters_df, _ORIGIN_COLUMNS, "account_id").select(
        *TABLES["rosters"].names
    )


def scan_time_entries(
    spark: SparkSession, path: str, team_id: str, lines: bool | None = None
) -> DataFrame:
    """Read saved entries as `time_entries`. Raw responses have no team ID, so their entries are assigned `team_id`."""
    responses_df, snapshot_rows_df = _read_documents(
        spark, path, lines, "time_entries", payloads.check_entry_responses
    )
    raw_entries_df = payloads.extract_raw_entries(
        responses_df, *_ORIGIN_COLUMNS, "snapshot", "fetched_at"
    ).drop("item")
    entries_df = raw_entries_df.withColumn("team_id", F.lit(team_id)).unionByName(
        snapshot_rows_df.withColumnRenamed("entry_pos", "item_pos")
    )
    # Paths are long and nearly identical, so sort by their ranks to avoid shuffling the full strings.
    paths_df = (
        responses_df.select("file")
        .union(snapshot_rows_df.select(F.explode(F.array("file", "snapshot.file"))))
        .distinct()
    )
    path_ranks_df = F.broadcast(
        materialize(add_row_numbers(paths_df, ["file"], "file_no"))
    )
    snapshot_columns = {
        f"snapshot_{name}": F.col("snapshot")[name] for name in _ORIGIN_COLUMNS
    }
    ranked_df = entries_df.withColumns(snapshot_columns).join(path_ranks_df, "file")
    ranked_df = ranked_df.join(
        path_ranks_df.toDF("snapshot_file", "snapshot_no"), "snapshot_file"
    )
    order_by = [
        "snapshot_no",
        "snapshot_block",
        "snapshot_line",
        "item_pos",
        "file_no",
        "block",
        "line",
    ]
    numbered_df = add_row_numbers(
        ranked_df.drop("file", "snapshot", "snapshot_file"), order_by, "entry_pos"
    )
    return numbered_df.select(*TABLES["time_entries"].names)


def validate_task_maps(documents_df: DataFrame) -> DataFrame:
    """Apply `payloads.validate_task_snapshots` and also reject maps with values that are neither objects nor null."""
    has_unknown_layout = F.exists(
        "items",
        lambda item: ~F.schema_of_variant(item["value"]).rlike("^(OBJECT|VOID)"),
    )
    reason = F.coalesce("reason", F.when(has_unknown_layout, "unknown_layout"))
    return payloads.validate_task_snapshots(documents_df).withColumn("reason", reason)


def scan_tasks(
    spark: SparkSession,
    path: str,
    lines: bool | None = None,
    by_precedence: bool = False,
) -> DataFrame:
    """Read saved task documents as `task_docs`, numbered in file order.

    With `by_precedence`, documents are numbered so that reports resolve duplicate tasks correctly: the last
    snapshot takes precedence, then the smallest key within that snapshot.
    """

    def validate_with_keys(documents_df: DataFrame) -> DataFrame:
        return validate_task_maps(documents_df).withColumn(
            "keys", F.json_object_keys("body")
        )

    responses_df, snapshot_rows_df = _read_documents(
        spark, path, lines, "task_docs", validate_with_keys
    )
    docs_df = payloads.extract_task_docs(
        responses_df, *_ORIGIN_COLUMNS, "snapshot", "fetched_at"
    ).unionByName(snapshot_rows_df.drop("doc_pos"))
    if by_precedence:
        numbered_df = number_documents(docs_df, ["snapshot"], *_ORIGIN_COLUMNS)
    else:
        keys_df = responses_df.select(
            *_ORIGIN_COLUMNS, F.posexplode("keys").alias("key_pos", "task_key")
        )
        key_positions_df = keys_df.groupBy(*_ORIGIN_COLUMNS, "task_key").agg(
            F.max("key_pos").alias("key_pos")
        )
        numbered_df = add_row_numbers(
            docs_df.join(key_positions_df, [*_ORIGIN_COLUMNS, "task_key"], "left"),
            [*_ORIGIN_COLUMNS, "key_pos"],
            "doc_pos",
        )
    return numbered_df.select(*TABLES["task_docs"].names)
