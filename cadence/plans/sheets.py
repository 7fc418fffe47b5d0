"""Sheet jobs: reading task ranges, sizing blocks, writing and appending
report rows, profiling grids and exporting workbooks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import history
from cadence.operators import sheets as ops
from cadence.operators.graph import dependency_edges, layer_dag
from cadence.operators.shaping import dated_name
from cadence.plans.common import CATALOG_SQL, DEFAULT_AS_OF, load_catalog, table
from cadence.session import by_shuffle, checkpoint, new_output_path
from cadence.sources.files import write_at_paths
from cadence.sources.tables import write_table
from cadence.sources.workbook import workbook_files

#: Columns of the error payload a sheet-sink report delivers, in order.
PAYLOAD_COLUMNS = ("seq", "error_timestamp", "last_action", "run_type")


def _cells(spark, data_dir):
    return table(spark, data_dir, "sheet_cells")


def range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet-sourced task's configured range of its workbook grid."""
    cat = load_catalog(spark, data_dir).where(F.lower("data_source") == "google sheets")
    return ops.range_read(_cells(spark, data_dir), ops.task_ranges(cat, "data_source_id"))


def range_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data block size and A1 label of every sheet."""
    return ops.range_extent(_cells(spark, data_dir))


def _sheet_sinks(spark, data_dir):
    cat = load_catalog(spark, data_dir)
    return cat.where((F.lower("data_storage_type") == "google sheets") & F.col("wb_sheet_name").isNotNull())


def error_payload(spark: SparkSession, data_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """Long-form payload of each task: its newest errors in rank order.

    With ``keys``, ``(id, key)``, only of the tasks that are named there, each
    under its key instead of its id.
    """
    latest = history.latest_errors(history.distinct_errors(table(spark, data_dir, "task_errors"), "task_id", "error_timestamp", "last_action", "run_type"))
    rows = latest.select(F.col("task_id").alias("id"), "rank", F.col("seq").cast("string").alias("seq"),
                         F.date_format("error_timestamp", "yyyy-MM-dd HH:mm:ss").alias("error_timestamp"),
                         "last_action", "run_type")
    if keys is not None:
        rows = rows.join(by_shuffle(keys), "id").drop("id").withColumnRenamed("key", "id")
    return ops.payload_cells(rows, "id", "rank", list(PAYLOAD_COLUMNS))


def range_overwrite(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """New grid of every sheet a sheet-sink task writes, as written.

    The touched sheets' new versions are written to ``output_path`` (a fresh
    folder by default), each file sorted by workbook, sheet and position.
    Workbooks are many and mostly small, so a folder per workbook would
    mean thousands of tiny files; sorted files let a reader of one workbook
    skip the row groups of the others instead.
    """
    tasks = _sheet_sinks(spark, data_dir)
    grid = ops.range_overwrite(_cells(spark, data_dir), ops.task_ranges(tasks, "data_storage_id"),
                               error_payload(spark, data_dir))
    path = output_path or new_output_path(spark, "range_overwrite")
    write_table(grid.sortWithinPartitions("workbook", "sheet", "row", "col"), path)
    return spark.read.parquet(path).select("workbook", "sheet", "row", "col", "value", "kind")


def range_append(spark: SparkSession, data_dir: str, grid_path: str | None = None) -> DataFrame:
    """Cells appended below the last used row of each appending sheet sink.

    The cells are appended to the grid table at ``grid_path`` (a fresh table
    by default) and returned.
    """
    tasks = _sheet_sinks(spark, data_dir).where(F.col("append"))
    present = _cells(spark, data_dir).select("workbook", "sheet", "row")
    if grid_path is not None:
        try:
            present = present.unionByName(spark.read.parquet(grid_path).select("workbook", "sheet", "row"))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
    # Placed before the grid changes, which decides where they go.
    cells = checkpoint(ops.range_append(present, ops.task_ranges(tasks, "data_storage_id"), error_payload(spark, data_dir)))
    path = grid_path or new_output_path(spark, "range_append")
    write_table(cells.withColumn("kind", F.lit("string")), path, mode="append")
    return cells


def workbook_delivery(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Write every workbook task's newest errors into its tab of its workbook.

    Tasks that share a file write in ascending dependency level, then id, each
    clearing only its own range. Every file is built once, under ``root`` (a
    fresh folder by default). Returns the final cells and the task that wrote each.
    """
    cat = load_catalog(spark, data_dir)
    tasks = cat.where((F.lower("data_storage_type") == "excel") & F.col("data_storage_id").isNotNull() & F.col("wb_sheet_name").isNotNull())
    names = dated_name(tasks, as_of).select("id", F.concat_ws("/", "data_storage_id", "dated_file_name").alias("path"))
    edges = dependency_edges(cat).select("id", "upstream_id")
    depth = layer_dag(cat.select("id"), edges).select("id", "depth")
    # The writing order stands for the id while ranges are merged.
    turn = F.struct(F.col("depth").isNull().alias("last"), F.coalesce("depth", F.lit(0)).alias("depth"), "id").alias("turn")
    places = tasks.select("id", "wb_sheet_name", "wb_start_row", "wb_start_column", "wb_end_row", "wb_end_column")
    turns = checkpoint(places.join(by_shuffle(names), "id").join(by_shuffle(depth), "id").withColumn("turn", turn))
    payload = error_payload(spark, data_dir, turns.select("id", F.col("turn").alias("key")))
    rows = checkpoint(payload.withColumn("value", F.coalesce("value", F.lit(""))))
    # A task without errors writes nothing, so it clears nothing either.
    ranges = ops.task_ranges(turns.drop("id").withColumnRenamed("turn", "id"), "path").join(by_shuffle(rows.select("id").distinct()), "id", "left_semi")
    out = root or new_output_path(spark, "workbook_delivery")
    write_table(ops.merged_writes(ranges, rows), f"{out}/cells")
    cells = spark.read.parquet(f"{out}/cells")
    write_at_paths(workbook_files(cells), f"{out}/files", "workbook", "content")
    return cells.select(F.col("workbook").alias("path"), "sheet", "row", "col", "value", F.col("id.id").alias("id"))


def sheet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation profile of every sheet grid."""
    return ops.sheet_profile(_cells(spark, data_dir))


def workbook_export(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """One .xlsx file per workbook, written to ``output_path`` as
    ``<workbook>.xlsx`` and returned as rows with the file content."""
    files = workbook_files(_cells(spark, data_dir))
    path = output_path or new_output_path(spark, "workbook_export")
    write_table(files, path)
    written = spark.read.parquet(path)
    from cadence.sources.files import write_binary_files
    write_binary_files(written, path + "/files", "workbook", ".xlsx", "content")
    return written


def _ranges_sql(workbook: str, where: str) -> str:
    return f"""
  SELECT id, {workbook} AS workbook, wb_sheet_name AS sheet, coalesce(wb_start_row, 2) AS r0,
    coalesce(wb_start_column, 1) AS c0, CASE WHEN wb_end_row <> 0 THEN wb_end_row END AS r1,
    CASE WHEN wb_end_column <> 0 THEN wb_end_column END AS c1
  FROM ({CATALOG_SQL}) c WHERE {where}
"""


RANGE_READ_SQL = f"""
SELECT g.id, s.row - g.r0 + 1 AS out_row, CAST(s.col - g.c0 + 1 AS INTEGER) AS out_col, s.value, s.kind
FROM ({_ranges_sql('data_source_id', "lower(data_source) = 'google sheets'")}) g
JOIN sheet_cells s ON s.workbook = g.workbook AND s.sheet = g.sheet
WHERE s.row >= g.r0 AND s.col >= g.c0 AND (g.r1 IS NULL OR s.row <= g.r1) AND (g.c1 IS NULL OR s.col <= g.c1)
"""

SHEET_PROFILE_SQL = """
WITH r AS (SELECT workbook, sheet, row, max(col) AS w, count(*) AS n FROM sheet_cells GROUP BY ALL),
h AS (SELECT workbook, sheet, n AS header_width FROM r WHERE row = 1)
SELECT s.workbook, s.sheet, coalesce(max(h.header_width), 0) AS header_width,
  (SELECT count(*) FROM r WHERE r.workbook = s.workbook AND r.sheet = s.sheet) AS n_rows,
  (SELECT count(*) FROM r WHERE r.workbook = s.workbook AND r.sheet = s.sheet AND r.row >= 2
     AND r.w < coalesce(max(h.header_width), 0)) AS ragged_rows,
  count(*) FILTER (WHERE kind = 'empty') AS empty_cells, count(*) FILTER (WHERE kind = 'number') AS n_numbers,
  count(*) FILTER (WHERE kind = 'date') AS n_dates,
  count(*) FILTER (WHERE value <> regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS padded_values
FROM sheet_cells s LEFT JOIN h ON s.workbook = h.workbook AND s.sheet = h.sheet GROUP BY s.workbook, s.sheet
"""

RANGE_EXTENT_SQL = """
WITH r AS (SELECT workbook, sheet, row, max(col) AS w FROM sheet_cells GROUP BY ALL)
SELECT workbook, sheet, count(*) FILTER (WHERE row >= 2) AS n_rows,
  CAST(coalesce(max(w) FILTER (WHERE row >= 2), 0) AS INTEGER) AS width,
  1 + count(*) FILTER (WHERE row >= 2) AS end_row,
  CAST(coalesce(max(w) FILTER (WHERE row >= 2), 0) AS INTEGER) AS end_col
FROM r GROUP BY workbook, sheet
"""
