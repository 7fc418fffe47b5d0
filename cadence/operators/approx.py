"""Approximate aggregates for the busiest tasks and the largest logs.

* Quantiles: Spark's ``percentile_approx`` (a mergeable quantile summary);
  returned values are taken from the data and their rank error is at most
  ``1 / accuracy`` of the count.
* Distinct counts: HyperLogLog++ via ``approx_count_distinct``.
* Heavy hitters: a Misra-Gries summary per partition, merged across
  partitions. With ``k`` counters each estimate undercounts by at most
  ``(N - sum of counters) / (k + 1)``; adding that bound gives estimates that
  never understate. Memory per task is ``k`` counters plus one Arrow batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.history import distinct_errors, is_real_failure, run_totals, signatures
from cadence.session import checkpoint

#: Quantile summary accuracy: rank error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def runtime_quantiles(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of each task's distinct run durations."""
    runs = run_totals(metrics.distinct())
    q = F.percentile_approx("total_seconds", [0.5, 0.9, 0.99], accuracy)
    return runs.groupBy("task_id").agg(F.count(F.lit(1)).alias("n_runs"), q.alias("_q")).select(
        "task_id", "n_runs", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def failing_tasks_daily(errors: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day: exact distinct real errors and an estimate of failing tasks."""
    real = distinct_errors(errors.where(is_real_failure(F.col("run_type"))), "task_id", "error_timestamp")
    return real.groupBy(F.to_date("error_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_errors"),
        F.approx_count_distinct("task_id", rsd).alias("failing_tasks"))


def _reduce(keys: np.ndarray, counts: np.ndarray, k: int):
    """Misra-Gries reduction: keep at most ``k`` counters, subtracting the
    (k+1)-th largest count from all."""
    if len(keys) <= k:
        return keys, counts
    cut = np.partition(counts, len(counts) - (k + 1))[len(counts) - (k + 1)]
    keep = counts > cut
    return keys[keep], counts[keep] - cut


def misra_gries(df: DataFrame, column: str, k: int) -> DataFrame:
    """Merged Misra-Gries summary ``(key, count)`` of ``column`` with at most
    ``k`` counters. Undercounts each key by at most (N - sum(count)) / (k + 1).
    """
    def summarize(batches):
        keys, counts = np.array([], dtype=object), np.array([], dtype=np.int64)
        for pdf in batches:
            vc = pdf[column].value_counts(dropna=False)
            merged = pd.concat([pd.Series(counts, index=keys, dtype=np.int64), vc.astype(np.int64)])
            merged = merged.groupby(level=0, dropna=False).sum()
            keys, counts = _reduce(merged.index.to_numpy(dtype=object), merged.to_numpy(), k)
        yield pd.DataFrame({"key": keys, "count": counts})

    partial = df.select(F.col(column)).mapInPandas(summarize, "key string, count bigint")
    summed = partial.groupBy("key").agg(F.sum("count").alias("count"))
    # Merged counters: keep the k largest and subtract the (k+1)-th largest.
    # Summaries depend on the order of rows, so cut and counters must come from one evaluation.
    top = checkpoint(summed.orderBy(F.col("count").desc(), F.col("key")).limit(k + 1))
    cut = top.agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0))).first()[0] or 0
    return top.where(F.col("count") > cut).select("key", (F.col("count") - F.lit(cut)).alias("count"))


def top_signatures(errors: DataFrame, share: float = 0.01, slack: float = 0.005) -> DataFrame:
    """Signatures above ``share`` of all distinct errors, found in bounded memory.

    Every signature whose count exceeds ``share * N`` is returned, plus
    possibly some with at least ``(share - slack) * N``; ``est_errors``
    never understates and overstates by at most ``slack * N``.
    """
    sig = signatures(errors)
    n = sig.count()
    k = int(np.ceil(1.0 / (slack / 2))) - 1
    summary = misra_gries(sig, "signature", k)
    summary = checkpoint(summary)
    counted = summary.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    bound = (n - counted) // (k + 1)
    est = summary.select(F.col("key").alias("signature"),
                         (F.col("count") + F.lit(bound)).cast("bigint").alias("est_errors"))
    return est.where(F.col("est_errors") > share * n)
