"""Format timesheets whose columns vary by user as CSV lines.

With one column per start timestamp, users share no common schema, so these sheets are rendered as text. A sheet can
be paginated by column count. Each page is a complete table with its own header, which also bounds the line length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.functions.clock import instant_label
from hourloom.operators.joins import skew_join
from hourloom.operators.ordered import running_count_before, group_total, scan
from hourloom.operators.timesheet import TOTAL_LABEL

# Matches a line from `format_instant_sheet_lines`, capturing its label (quoted or unquoted) and the remaining fields.
_CSV_LINE_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",\n]++),([^\n]*+)\n'

# Values of the `section` column, in the order they appear on a page.
HEADER, PROJECTS, TOTALS = 0, 1, 2


def _assign_column_positions(cells: DataFrame, columns_per_page: int) -> DataFrame:
    """Return total `hours`, `page`, 1-based position (`place`) and page `width` per user and timestamp."""
    totals = cells.filter(F.isnull("project"))
    columns = totals.select(
        "user_name", F.isnull("start_ms").alias("is_last"), "start_ms", "hours"
    )
    numbered = scan(
        columns,
        ["user_name"],
        ["is_last", "start_ms"],
        n=running_count_before(),
        total=group_total(F.lit(1)),
    )
    page = F.floor(F.col("n") / columns_per_page)
    return numbered.select(
        "user_name",
        "start_ms",
        "hours",
        page.alias("page"),
        (F.col("n") % columns_per_page + 1).cast("int").alias("place"),
        F.least(F.col("total") - page * columns_per_page, F.lit(columns_per_page))
        .cast("int")
        .alias("width"),
    )


def _join_cells(sorted_cells: Column, width: Column) -> Column:
    """Concatenate sorted (`place`, `text`) cells into `width` comma-prefixed fields, leaving missing ones empty."""

    def format_cell(cell: Column, index: Column) -> Column:
        comma_count = cell["place"] - F.coalesce(
            F.get(sorted_cells, index - 1)["place"], F.lit(0)
        )
        return F.concat(F.repeat(F.lit(","), comma_count), cell["text"])

    trailing_commas = F.repeat(
        F.lit(","), width - F.element_at(sorted_cells, -1)["place"]
    )
    return F.concat(
        F.array_join(F.transform(sorted_cells, format_cell), ""), trailing_commas
    )


def _build_header_and_total_lines(positions: DataFrame, zone: str) -> DataFrame:
    """Build each page's header and total lines. Both cover every column, so no join or padding is needed."""
    heading = F.coalesce(instant_label("start_ms", zone), F.lit(TOTAL_LABEL))
    column = F.struct(
        "place", heading.alias("heading"), F.col("hours").cast("string").alias("text")
    )
    pages = positions.select("user_name", "page", column.alias("column")).groupBy(
        "user_name", "page"
    )
    header = F.concat(F.lit("project,is_total,"), F.array_join("columns.heading", ","))
    totals = F.concat(
        F.lit(f"{TOTAL_LABEL},true,"), F.array_join("columns.text", ",", "")
    )
    lines = F.stack(F.lit(2), F.lit(HEADER), header, F.lit(TOTALS), totals).alias(
        "section", "line_text"
    )
    return pages.agg(F.sort_array(F.collect_list("column")).alias("columns")).select(
        "user_name", "page", lines
    )


def _build_project_lines(cells: DataFrame, positions: DataFrame) -> DataFrame:
    """Build one CSV line per project for each page on which it has a value."""
    project_cells = cells.dropna(subset=["project", "hours"])
    positioned_cells = skew_join(
        project_cells,
        positions.drop("hours"),
        ["user_name", "start_ms"],
        nulls_match=True,
    )
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("place", F.col("hours").cast("string").alias("text")))
    )
    lines = positioned_cells.groupBy("user_name", "page", "project", "width").agg(
        sorted_cells.alias("filled")
    )
    prefix = F.concat(
        F.lit('"'), F.replace("project", F.lit('"'), F.lit('""')), F.lit('",false')
    )
    text = F.concat(prefix, _join_cells(F.col("filled"), F.col("width")))
    return lines.select(
        "user_name",
        "page",
        F.lit(PROJECTS).alias("section"),
        "project",
        text.alias("line_text"),
    )


def format_instant_sheet_lines(
    cells: DataFrame, zone: str, columns_per_page: int | None = None
) -> DataFrame:
    """Format the output of `instant_cells` as CSV lines in `line_text`.

    Callers should sort by `user_name`, `page`, `section` and `project`. Each line holds the project, the
    `is_total` flag and the cell values. If `columns_per_page` is omitted, all columns go on page 0.
    """
    positions = _assign_column_positions(cells, columns_per_page or 2**62)
    return _build_project_lines(cells, positions).unionByName(
        _build_header_and_total_lines(positions, zone), allowMissingColumns=True
    )


def parse_instant_sheets(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse complete CSV pages in `text` into non-empty (`project`, `start_ms`, `hours`) cells, excluding totals."""
    lines = F.arrays_zip(
        *[
            F.regexp_extract_all("text", F.lit(_CSV_LINE_PATTERN), group)
            for group in (1, 2)
        ]
    )
    headings = F.split(F.substring_index("text", "\n", 1), ",")
    parsed_pages = pages.select(
        *passthrough_cols, headings.alias("headings"), lines.alias("lines")
    )
    rows = parsed_pages.select(
        *passthrough_cols, "headings", F.inline("lines").alias("label", "rest")
    )
    cells = rows.filter(F.col("rest").startswith("false")).select(
        "*", F.posexplode(F.split("rest", ","))
    )
    heading = F.col("headings")[F.col("pos") + 1]
    unquoted = F.substring("label", F.lit(2), F.length("label") - 2)
    return cells.filter(
        (F.col("pos") > 0) & (F.col("col") != "") & (heading != TOTAL_LABEL)
    ).select(
        *passthrough_cols,
        F.replace(unquoted, F.lit('""'), F.lit('"')).alias("project"),
        F.unix_millis(heading.try_cast("timestamp")).alias("start_ms"),
        F.col("col").try_cast("double").alias("hours"),
    )
