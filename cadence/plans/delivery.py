"""Delivery and ingest jobs: table appends and overwrites, clean log tables,
catalog versions and snapshots, enforcement, CSV files, display shaping and
output retention.

Jobs that write take an output location; by default each run writes to a
fresh folder under :func:`cadence.session.output_root`, so no job ever
writes over the table it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import dates as d
from cadence.functions.text import decimal_text, sheet_date_text, sheet_timestamp_text
from cadence.operators import history, outputs, runs, shaping
from cadence.operators.catalog import catalog as first_rows
from cadence.operators.catalog import catalog_changes as changes
from cadence.plans.common import CATALOG_SQL, DEFAULT_AS_OF, DEFAULT_DAY_END, load_catalog, table
from cadence.session import by_shuffle, checkpoint, new_output_path, output_root
from cadence.sources.files import write_named_csv_files
from cadence.sources.tables import write_table

#: Columns of the log table that error rows are appended to.
LOG_COLUMNS = ("seq", "task_id", "error_timestamp", "error")
LOG_DDL = "seq BIGINT, task_id BIGINT, error_timestamp TIMESTAMP_NTZ, error STRING"


def create_table(spark: SparkSession, ddl: str, prefix: str) -> str:
    """Create an empty Parquet table with a fresh name; return the name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet")
    return name


def append_by_position(df: DataFrame, table_name: str) -> None:
    """Append rows to an existing table, matching columns by position."""
    df.write.insertInto(table_name)


def overwrite_by_position(df: DataFrame, table_name: str) -> None:
    """Replace all rows of an existing table in one write, by position."""
    df.write.insertInto(table_name, overwrite=True)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's error rows to a fresh log table in turn; return its
    final contents.

    The log is read once, into a copy that names each row's day. Spark skips
    Parquet pages by their range of days, which it cannot do by naive
    timestamps, so in a log written in the order of time an append reads little
    more than its own day.
    """
    errors = table(spark, data_dir, "task_errors").select(*LOG_COLUMNS)
    name = create_table(spark, LOG_DDL, "error_log")
    path = new_output_path(spark, "error_days")
    write_table(errors.withColumn("day", F.to_date("error_timestamp")), path)
    dated = spark.read.parquet(path)
    for day in [r["day"] for r in dated.select("day").distinct().orderBy("day").collect()]:
        append_by_position(dated.where(d.on_day(F.col("day"), day)).select(*LOG_COLUMNS), name)
    return spark.table(name)


def table_overwrite(spark: SparkSession, data_dir: str, day: str = DEFAULT_AS_OF[:10]) -> DataFrame:
    """Load all error rows into a report table, then replace them with the
    rows of ``day``; return the final contents."""
    errors = table(spark, data_dir, "task_errors").select(*LOG_COLUMNS)
    name = create_table(spark, LOG_DDL, "error_report")
    append_by_position(errors, name)
    overwrite_by_position(errors.where(d.on_day(F.col("error_timestamp"), day)), name)
    return spark.table(name)


def load_timestamp(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                   column: str = "insert_timestamp") -> DataFrame:
    """Run metrics stamped with the load time under ``column``."""
    return shaping.load_timestamp(table(spark, data_dir, "run_metrics"), column, as_of)


def error_log_ingest(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The error log as a clean table partitioned by ``error_date``: repeats
    dropped, NULL run types as ''. Late rows are kept."""
    clean = clean_error_log(table(spark, data_dir, "task_errors"))
    path = output_path or new_output_path(spark, "error_log")
    write_table(clean, path, partition_by=["error_date"])
    return spark.read.parquet(path).select(*clean.columns)


def clean_error_log(errors: DataFrame) -> DataFrame:
    return (history.distinct_errors(errors)
            .withColumn("run_type", F.coalesce("run_type", F.lit("")))
            .withColumn("error_date", F.to_date("error_timestamp")))


METRICS_COLUMNS = ("task_id", "recorded_at", "run_type", "data_retrieval_time", "data_storage_time",
                   "file_storage_time", "recorded_total", "total_seconds", "run_date")


def clean_metrics(metrics: DataFrame) -> DataFrame:
    return (history.run_totals(metrics).withColumnRenamed("total_time", "recorded_total")
            .withColumn("run_date", F.to_date("recorded_at")))


def metrics_ingest(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Run metrics as a clean table partitioned by ``run_date``, exact repeats
    dropped, with a recomputed total per run."""
    clean = clean_metrics(table(spark, data_dir, "run_metrics").distinct())
    path = output_path or new_output_path(spark, "run_metrics")
    write_table(clean, path, partition_by=["run_date"])
    return spark.read.parquet(path).select(*METRICS_COLUMNS)


def apply_task_updates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       output_path: str | None = None) -> DataFrame:
    """Apply the state changes received up to ``as_of`` and write the
    catalog's next version (a new folder, never the one read)."""
    cat = load_catalog(spark, data_dir)
    updates = table(spark, data_dir, "task_updates").where(F.col("received_at") <= d.ts(as_of))
    state = runs.latest_state(updates)
    nxt = runs.apply_state(cat, state)
    path = output_path or new_output_path(spark, "catalog_version")
    version = (cat.drop("operational", "last_run", "last_attempt", "run_requested")
               .join(nxt, "id")
               .withColumn("run_requested", F.when(F.col("requested"), "TRUE").when(~F.col("requested"), "FALSE"))
               .withColumnRenamed("status", "operational"))
    write_table(version, path)
    return spark.read.parquet(path).select(
        "id", F.col("operational").alias("status"), "requested", "last_run", "last_attempt")


def catalog_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                     snapshot_path: str | None = None) -> DataFrame:
    """Hourly snapshot of the raw catalog into a table partitioned by
    ``snapshot_ts``. A rerun within the hour replaces only that partition;
    an empty catalog writes nothing. Returns the hour's snapshot rows."""
    hour = F.date_trunc("hour", d.ts(as_of)).cast("timestamp_ntz")
    path = snapshot_path or f"{output_root(spark)}/catalog_snapshot"
    tasks = table(spark, data_dir, "report_tasks")
    if tasks.isEmpty():
        return tasks.select("id", "extract_row", hour.alias("snapshot_ts"))
    (tasks.withColumn("snapshot_ts", hour).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_ts").parquet(path))
    snap = spark.read.parquet(path).withColumn("snapshot_ts", F.col("snapshot_ts").cast("timestamp_ntz"))
    return snap.where(F.col("snapshot_ts") == hour).select("id", "extract_row", "snapshot_ts")


def failure_enforcement(spark: SparkSession, data_dir: str, as_of=DEFAULT_DAY_END,
                        output_path: str | None = None) -> DataFrame:
    """Pause or disable every task that has just failed.

    Writes the catalog's next version (``catalog``) with the new statuses and
    the disabled-task alerts (``alerts``) under ``output_path``; returns one
    row per changed task.
    """
    cat = load_catalog(spark, data_dir)
    status = history.failure_status(cat, table(spark, data_dir, "task_errors"), as_of)
    changed = (status.where(~F.col("new_status").eqNullSafe(F.col("old_status")))
               .join(cat.select("id", "name", F.col("owner_email").alias("recipient")), "id"))
    kind = F.when(F.col("new_status") == "Disabled", F.lit("disabled")).otherwise(F.lit("paused"))
    subject = F.when(F.col("kind") == "disabled", runs.subject(F.col("id"), F.col("name"), "Task Disabled"))
    out = changed.withColumn("kind", kind).withColumn("subject", subject) \
        .select("id", "old_status", "new_status", "kind", "recipient", "subject")
    path = output_path or new_output_path(spark, "failure_enforcement")
    write_table(out, f"{path}/changes")
    written = spark.read.parquet(f"{path}/changes")
    nxt = (cat.join(written.select("id", "new_status"), "id", "left")
           .withColumn("operational", F.coalesce("new_status", "operational")).drop("new_status"))
    write_table(nxt, f"{path}/catalog")
    write_table(written.where(F.col("kind") == "disabled"), f"{path}/alerts")
    return written


def display_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet display text of each catalog row's last run and manual time."""
    t = table(spark, data_dir, "report_tasks")
    return t.select("extract_row", sheet_timestamp_text(F.col("last_run")).alias("last_run_text"),
                    sheet_date_text(F.col("last_run")).alias("last_run_day"),
                    decimal_text(F.col("manual_time")).alias("manual_time_text"))


def dated_name(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Output file name of each file-delivering task at ``as_of``."""
    return shaping.dated_name(load_catalog(spark, data_dir), as_of).select("id", "file_name", "dated_file_name")


def csv_export(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Write each CSV-sink task's newest errors to its dated file.

    Files go to ``root/<data_storage_id>/<dated name>`` (``root`` is a fresh
    folder by default) with a header and no index; writing again replaces
    them. Of tasks that share a path, the one with the smallest id writes
    there and each other one in a subfolder named by its id. Returns ``(id, folder, file_name, rows)`` per file, ``folder`` being where it lies.
    """
    cat = load_catalog(spark, data_dir).where(F.lower("data_storage_type") == "csv")
    names = checkpoint(shaping.dated_name(cat, as_of).select(
        "id", F.coalesce("data_storage_id", F.lit("")).alias("folder"), F.col("dated_file_name").alias("file_name")))
    latest = history.latest_errors(history.distinct_errors(table(spark, data_dir, "task_errors"), "task_id", "error_timestamp", "last_action", "run_type"))
    # Both the places of the files and their lines come from these rows.
    rows = checkpoint(latest.select(F.col("task_id").alias("id"), "task_id", "rank", "seq",
                                    F.date_format("error_timestamp", "yyyy-MM-dd HH:mm:ss").alias("error_timestamp"),
                                    "last_action", "run_type")
                      .join(by_shuffle(names), "id"))
    path = root or new_output_path(spark, "csv_export")
    first = names.join(rows.select("id").distinct(), "id", "left_semi").groupBy("folder", "file_name").agg(F.min("id").alias("_first"))
    placed = names.join(first, ["folder", "file_name"]).withColumn(
        "place", F.when(F.col("id") == F.col("_first"), F.col("folder")).otherwise(F.concat_ws("/", "folder", "id")))
    files = checkpoint(write_named_csv_files(
        rows.join(placed.select("id", "place"), "id"), path, "place", "file_name", ["rank"],
        ["task_id", "rank", "seq", "error_timestamp", "last_action", "run_type"]).withColumnRenamed("folder", "place"))
    return placed.join(files, ["place", "file_name"]).select("id", F.col("place").alias("folder"), "file_name", "rows")


def catalog_changes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What changed in the catalog from its extract to ``as_of``, value by value.

    The old snapshot holds the tasks that have run before; the new one has all
    state changes received so far and leaves out tasks that are no longer operated.
    """
    cat = load_catalog(spark, data_dir)
    state = runs.apply_task_updates(cat, table(spark, data_dir, "task_updates"), as_of).select(
        "id", F.col("status").alias("operational"), "last_run", "last_attempt")
    now = cat.drop("operational", "last_run", "last_attempt").join(state, "id").select(*cat.columns)
    return changes(cat.where(F.col("last_run").isNotNull()), now.where(F.coalesce(F.lower("operational") != "non-operational", F.lit(True))))


def latest_output_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest delivered file of every output dataset."""
    return outputs.latest_output_per_dataset(table(spark, data_dir, "output_files"))


def snapshot_retention(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Files kept under the five-generation rule, written as a new list."""
    kept = outputs.snapshot_retention(table(spark, data_dir, "output_files"))
    path = output_path or new_output_path(spark, "retained_files")
    write_table(kept, path)
    return spark.read.parquet(path)


def retained_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes kept and freed per dataset under the retention rule."""
    return outputs.retained_storage(table(spark, data_dir, "output_files"))


# ---------------------------------------------------------------- reference SQL

TABLE_APPEND_SQL = "SELECT seq, task_id, error_timestamp, error FROM task_errors"

TABLE_OVERWRITE_SQL = """SELECT seq, task_id, error_timestamp, error FROM task_errors
WHERE CAST(error_timestamp AS DATE) = DATE '2024-03-27'"""

LOAD_TIMESTAMP_SQL = "SELECT *, TIMESTAMP '2024-03-27 10:30:00' AS insert_timestamp FROM run_metrics"

ERROR_LOG_INGEST_SQL = """
SELECT seq, task_id, last_action, last_function, error, error_timestamp, last_attempt,
  coalesce(run_type, '') AS run_type, logged_at, CAST(error_timestamp AS DATE) AS error_date
FROM (SELECT DISTINCT * FROM task_errors)
"""

METRICS_INGEST_SQL = """
SELECT task_id, recorded_at, run_type, data_retrieval_time, data_storage_time, file_storage_time,
  total_time AS recorded_total,
  CAST(coalesce(data_retrieval_time, 0) + coalesce(data_storage_time, 0) + coalesce(file_storage_time, 0) AS BIGINT)
    AS total_seconds, CAST(recorded_at AS DATE) AS run_date
FROM (SELECT DISTINCT * FROM run_metrics)
"""

APPLY_TASK_UPDATES_SQL = f"""
WITH c AS ({CATALOG_SQL}),
u AS (SELECT DISTINCT ON (update_id) *, lower(action) AS a FROM task_updates
      WHERE received_at <= TIMESTAMP '2024-03-27 10:30:00'),
s AS (SELECT task_id,
  max(updated_at) FILTER (WHERE a IN ('attempt', 'success')) AS att,
  max(updated_at) FILTER (WHERE a = 'success') AS ok,
  arg_max(CASE a WHEN 'pause' THEN 'Paused' WHEN 'disable' THEN 'Disabled' ELSE 'Operational' END,
          struct_pack(t := updated_at, i := update_id)) FILTER (WHERE a IN ('success', 'pause', 'disable', 'resume')) AS st,
  arg_max(a = 'request', struct_pack(t := updated_at, i := update_id)) FILTER (WHERE a IN ('request', 'clear_request')) AS rq
  FROM u GROUP BY task_id)
SELECT c.id, coalesce(s.st, c.operational) AS status, coalesce(s.rq, lower(c.run_requested) = 'true') AS requested,
  coalesce(s.ok, c.last_run) AS last_run, coalesce(s.att, c.last_attempt) AS last_attempt
FROM c LEFT JOIN s ON c.id = s.task_id
"""

DISPLAY_FORMAT_SQL = """
SELECT extract_row,
  CASE WHEN last_run IS NULL THEN NULL WHEN hour(last_run) = 0 AND minute(last_run) = 0
    THEN strftime(last_run, '%m/%d/%Y') ELSE strftime(last_run, '%m/%d/%Y %I:%M:%S %p') END AS last_run_text,
  strftime(last_run, '%m/%d/%Y') AS last_run_day, CAST(manual_time AS VARCHAR) AS manual_time_text
FROM report_tasks
"""

LATEST_OUTPUT_PER_DATASET_SQL = """
SELECT dataset, arg_max(file_id, struct_pack(a := snapshot_ts, b := file_id)) AS file_id,
  max(snapshot_ts) AS snapshot_ts, arg_max(file_name, struct_pack(a := snapshot_ts, b := file_id)) AS file_name,
  count(*) AS n_files
FROM output_files GROUP BY dataset
"""

SNAPSHOT_RETENTION_SQL = """
WITH g AS (SELECT dataset, day, CAST(row_number() OVER (PARTITION BY dataset ORDER BY day DESC) AS INTEGER) AS generation
  FROM (SELECT DISTINCT dataset, CAST(snapshot_ts AS DATE) AS day FROM output_files))
SELECT f.file_id, f.dataset, f.snapshot_ts, g.generation FROM output_files f
JOIN g ON f.dataset = g.dataset AND CAST(f.snapshot_ts AS DATE) = g.day WHERE g.generation <= 5
"""

RETAINED_STORAGE_SQL = f"""
WITH k AS ({SNAPSHOT_RETENTION_SQL})
SELECT f.dataset, count(k.file_id) AS kept_files,
  CAST(coalesce(sum(coalesce(f.bytes, 0)) FILTER (WHERE k.file_id IS NOT NULL), 0) AS BIGINT) AS kept_bytes,
  count(*) FILTER (WHERE k.file_id IS NULL) AS freed_files,
  CAST(coalesce(sum(coalesce(f.bytes, 0)) FILTER (WHERE k.file_id IS NULL), 0) AS BIGINT) AS freed_bytes
FROM output_files f LEFT JOIN k ON f.file_id = k.file_id GROUP BY f.dataset
"""

FAILURE_ENFORCEMENT_SQL = None  # built below from the failure rule


def _enforcement_sql() -> str:
    from cadence.plans.history import FAILURE_STATUS_SQL
    return f"""
SELECT f.id, f.old_status, f.new_status,
  CASE WHEN f.new_status = 'Disabled' THEN 'disabled' ELSE 'paused' END AS kind,
  c.owner_email AS recipient,
  CASE WHEN f.new_status = 'Disabled' THEN 'Task ' || CAST(f.id AS VARCHAR) || ' - ' || c.name || ' - Task Disabled' END
    AS subject
FROM ({FAILURE_STATUS_SQL}) f JOIN ({CATALOG_SQL}) c ON f.id = c.id
WHERE f.new_status IS DISTINCT FROM f.old_status
"""


FAILURE_ENFORCEMENT_SQL = _enforcement_sql()

CATALOG_SNAPSHOT_SQL = "SELECT id, extract_row, TIMESTAMP '2024-03-27 10:00:00' AS snapshot_ts FROM report_tasks"
