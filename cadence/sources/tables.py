"""Loading the catalog and log tables, and writing versioned tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Reads stay lazy so that Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The tables the jobs read.
CATALOG_TABLES = (
    "report_tasks", "task_errors", "run_metrics", "task_runs", "task_updates",
    "sheet_cells", "output_files", "stored_queries", "pay_rates",
)
#: Shared warehouse tables that stored queries run against.
SHARED_TABLES = ("orders", "lineitem", "customer", "nation")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, names=SHARED_TABLES) -> None:
    """Register tables of ``data_dir`` as temporary views under their names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``, optionally partitioned.

    The default mode refuses to write over an existing folder: jobs write a
    new version beside the one they read, never over it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
