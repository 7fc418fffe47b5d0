"""The task catalog: de-duplication, status and rate normalisation, queues
and validation.

A catalog extract may hold several rows for one task id; the one earliest in
the extract (smallest ``extract_row``) is the real one. Picking it is an
aggregation, not a window: the minimum of a struct led by ``extract_row`` is
combined map-side, so an id repeated millions of times costs no more than
one repeated twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.dates import WEEKDAYS
from cadence.session import by_shuffle

#: Task statuses in their canonical spelling.
STATUSES = ("Operational", "Paused", "Disabled", "Cycle", "Test Only", "Non-Operational")
#: Recurrence rates in their canonical spelling.
RATES = ("Hourly", "Daily", "Weekly", "Monthly", "Bi-Weekly")
#: Rates the due rule accepts as written.
DUE_RATE_NAMES = ("Hourly", "Daily", "Weekly", "Monthly")


def first_per_key(tasks: DataFrame, key: str = "id", order: str = "extract_row",
                  copies_col: str | None = "copies") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order``.

    With ``copies_col`` set, adds how many other rows shared the key.
    """
    others = [c for c in tasks.columns if c not in (key, order)]
    agg = [F.min(F.struct(order, *others)).alias("_first")]
    if copies_col:
        agg.append((F.count(F.lit(1)) - 1).cast("int").alias(copies_col))
    out = tasks.groupBy(key).agg(*agg)
    cols = [key] + [F.col(f"_first.{c}").alias(c) for c in [order] + others]
    if copies_col:
        cols.append(copies_col)
    return out.select(*cols)


def catalog(tasks: DataFrame, key: str = "id", order: str = "extract_row") -> DataFrame:
    """The de-duplicated catalog: first row per id, all columns.

    The winning ``extract_row`` of each id comes from a two-column
    aggregate; a semi join on that unique position keeps the winners. Later
    projections are pushed into both scans, so a job reading three catalog
    columns reads only those.
    """
    winners = tasks.groupBy(key).agg(F.min(order).alias(order))
    return tasks.join(by_shuffle(winners), [key, order], "left_semi")


def repeated_rows(tasks: DataFrame, key: str = "id", order: str = "extract_row") -> DataFrame:
    """Rows that lose to an earlier row of the same id."""
    winners = tasks.groupBy(key).agg(F.min(order).alias("_winner"))
    return (tasks.join(winners, key)
            .where(F.col(order) > F.col("_winner")).drop("_winner"))


def canonical(value: Column, names) -> Column:
    """``value`` matched ignoring case (not trimmed) to one of ``names``,
    returned in that spelling; NULL when nothing matches."""
    low = F.lower(value)
    out = F.lit(None).cast("string")
    for name in reversed(names):
        out = F.when(low == name.lower(), F.lit(name)).otherwise(out)
    return out


def status_of(operational: Column) -> Column:
    """Canonical status of a raw ``operational`` value (case folded, not trimmed)."""
    return canonical(operational, STATUSES)


def requested_of(run_requested: Column) -> Column:
    """True when the request flag reads 'true' in any case."""
    return F.coalesce(F.lower(run_requested) == "true", F.lit(False))


def rate_of(auto_recurrence: Column) -> Column:
    """Canonical recurrence rate (trimmed, case folded), else NULL."""
    return canonical(F.trim(auto_recurrence), RATES)


def normalize_catalog(cat: DataFrame) -> DataFrame:
    """Coded fields of a de-duplicated catalog in canonical form.

    Adds ``status``, ``requested``, ``rate`` and ``source`` and a
    ``schedulable`` flag: a status is known and, unless the task is a Cycle
    task, it has a source.
    """
    out = (cat
           .withColumn("status", status_of(F.col("operational")))
           .withColumn("requested", requested_of(F.col("run_requested")))
           .withColumn("rate", rate_of(F.col("auto_recurrence")))
           .withColumn("source", F.lower("data_source")))
    return out.withColumn(
        "schedulable",
        F.col("status").isNotNull() & ((F.col("status") == "Cycle") | F.col("source").isNotNull()))


def queue_of(operational: Column, data_source: Column, test_queue: bool = True,
             default: str | None = None) -> Column:
    """Which queue a task joins: 'cycle', 'test' or 'standard'.

    Status is compared ignoring case without trimming. Test Only and the
    standard statuses need a source unless ``test_queue`` is False, in which
    case Test Only tasks go to the test queue whatever their source.
    """
    low = F.lower(operational)
    has_source = data_source.isNotNull()
    test_cond = (low == "test only") & (has_source if test_queue else F.lit(True))
    return (F.when(low == "cycle", F.lit("cycle"))
            .when(test_cond, F.lit("test"))
            .when(low.isin("operational", "paused", "disabled") & has_source, F.lit("standard"))
            .otherwise(F.lit(default)))


def classify_tasks(cat: DataFrame) -> DataFrame:
    """Queue of each catalog task; tasks in no queue are left out."""
    return (cat.select("id", queue_of(F.col("operational"), F.col("data_source")).alias("queue"))
            .where(F.col("queue").isNotNull()))


def clean_header(raw: Column) -> Column:
    """Lower-case a warehouse header; a name ending in 'x' loses every 'x'."""
    low = F.lower(raw)
    return F.when(low.endswith("x"), F.replace(low, F.lit("x"), F.lit(""))).otherwise(low)


def normalize_header_table(headers: DataFrame) -> DataFrame:
    """Clean a ``(position, raw)`` header table and flag colliding names."""
    from pyspark.sql import Window
    out = headers.withColumn("clean", clean_header(F.col("raw")))
    w = Window.partitionBy("clean")
    return out.withColumn("collision", F.count(F.lit(1)).over(w) > 1) \
        .select("position", "raw", "clean", "collision")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of ``df`` with :func:`clean_header`'s rule.

    Raises ``ValueError`` when two columns would get the same name. The rule
    is meant for catalog headers; payload columns should only be lower-cased.
    """
    def clean(name: str) -> str:
        low = name.lower()
        return low.replace("x", "") if low.endswith("x") else low
    names = [clean(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after cleaning: {dupes}")
    return df.toDF(*names)


def validation_problems(tasks: DataFrame, stored_queries: DataFrame) -> DataFrame:
    """Every ``(extract_row, id, problem)`` that would make scheduling or
    delivery misbehave. See :data:`PROBLEM_RULES` for the checks."""
    winners = tasks.groupBy("id").agg(F.min("extract_row").alias("_winner"))
    query_ids = stored_queries.select(F.col("query_id").alias("_qid")).distinct()
    t = (tasks.join(winners, "id")
         .join(query_ids, F.col("data_source_id") == F.col("_qid"), "left"))
    hour, dom, day = F.col("recurrence_hour"), F.col("recurrence_day_of_month"), F.col("auto_recurrence_day")
    checks = {
        "repeated_id": F.col("extract_row") > F.col("_winner"),
        "bad_status": F.coalesce(~F.lower("operational").isin(*[s.lower() for s in STATUSES]), F.lit(True)),
        "bad_rate": F.coalesce(~F.col("auto_recurrence").isin(*DUE_RATE_NAMES), F.lit(True)),
        "bad_hour": F.coalesce(~hour.between(0, 23), F.lit(False)),
        "bad_weekday": day.isNotNull() & ~day.isin(*WEEKDAYS),
        "bad_day_of_month": dom.isNotNull() & ~dom.between(1, 31),
        "missing_query": F.coalesce(F.lower("data_source").startswith("sql"), F.lit(False))
                         & F.col("_qid").isNull(),
    }
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return (t.select("extract_row", "id", F.explode(F.array_compact(flags)).alias("problem")))


def _as_text(column: Column, kind: str) -> Column:
    return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS") if kind.startswith("timestamp") else column.cast("string")


def catalog_changes(old: DataFrame, new: DataFrame, key: str = "id", ignore: tuple[str, ...] = ("extract_row",)) -> DataFrame:
    """Every value that differs between two snapshots with the same columns.

    Returns ``(key, column_name, change, old_value, new_value)`` with the values
    as text. ``change`` is 'insert' or 'delete' for rows that only one snapshot
    has, where the other counts as all NULL, else 'update'.
    """
    kinds = {c: k for c, k in new.dtypes if c not in (key, *ignore)}
    side = lambda df, name: df.select(key, F.struct(*[_as_text(F.col(c), k).alias(c) for c, k in kinds.items()]).alias(name))
    both = side(old, "old").join(side(new, "new"), key, "full")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in kinds])
    return both.select(key, change.alias("change"), F.explode(F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))).alias("v")).select(
        key, "v.column_name", "change", "v.old_value", "v.new_value")


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str = "id", undo: bool = False) -> DataFrame:
    """``snapshot`` with the rows of :func:`catalog_changes` applied, or taken back with ``undo``.

    Columns that the changes leave out keep their values; they are NULL in new rows.
    """
    value, gone, born = ("old_value", "insert", "delete") if undo else ("new_value", "delete", "insert")
    edits = changes.groupBy(key).agg(F.first("change").alias("_change"), F.map_from_entries(F.collect_list(F.struct("column_name", value))).alias("_to"))
    kept = snapshot.withColumn("_had", F.lit(True)).join(edits, key, "full").where(F.coalesce(F.col("_change") != gone, F.lit(True)))
    kept = kept.where(F.col("_had") | (F.col("_change") == born))
    edited = lambda c, k: F.when(F.map_contains_key("_to", F.lit(c)), F.col("_to")[c].cast(k)).otherwise(F.col(c))
    return kept.select(*[c if c == key else edited(c, k).alias(c) for c, k in snapshot.dtypes])
