"""Quality rules for documents, with verdicts on whole hosts.

Each document is measured on its own row with built-in functions, so texts
are never shuffled. Rule failures are then summed by host, each host's failure
rate is shrunk towards the rate of all hosts, and documents of hosts that
still fail too often are rejected with the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import let, store, whole_row
from cadence.sources.tables import read_table

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: A document fails with fewer words, or with a larger share (%) of words in repeated windows.
MIN_WORDS = 50
MAX_REPEATED = 50
#: A host is rejected if its shrunk failure rate is above this.
MAX_HOST_FAILURES = 0.8
#: Parts that the documents of a host are dealt into when its verdict comes back to them.
HOST_PARTS = 32
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs twice or more.

    Windows are hashed, and each hash is sorted together with its position:
    equal windows are then neighbours that still know where they stood. That takes n log n steps for texts of any length.
    """
    def covered(h: Column) -> Column:
        n = F.size(h) - 2
        same = lambda a, b: a["code"] == b["code"]

        def placed(x: Column, i: Column) -> Column:
            return F.struct(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("code"), i.cast("long").alias("at"))

        def runs(p: Column) -> Column:
            steps = F.transform(p, lambda x, j: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, j + 1) - x, F.lit(3).cast("long"))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

        def repeated(s: Column) -> Column:
            twice = F.filter(s, lambda x, j: F.coalesce(same(x, F.get(s, j - 1)), F.lit(False))
                             | F.coalesce(same(x, F.get(s, j + 1)), F.lit(False)))
            return let(F.sort_array(F.transform(twice, lambda x: x["at"])), runs)

        return let(F.sort_array(F.transform(F.slice(h, 1, n), placed)), repeated)

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), covered))


def measures(text: Column) -> Column:
    """Struct of the :data:`MEASURES` of a text; null counts as empty.

    ``word_chars`` and ``n_symbols`` count code points, ``n_dup_lines`` lines
    with a word that equal an earlier line.
    """
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.array_remove(F.split(body, GAP), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words")))


def host_rates(judged: DataFrame, host: str = "host", failed: str = "failed") -> DataFrame:
    """Documents, failures and shrunk failure rate of each host.

    The prior is a beta distribution with the mean and spread of the hosts'
    own rates (method of moments, less the spread that counting alone gives),
    so a host with few documents stays close to the common rate.
    """
    hosts = judged.groupBy(host).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    s = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("n_docs")).alias("noise")).first()
    mean = min(max(s["mean"] or 0.0, 1e-3), 1 - 1e-3)
    most = mean * (1 - mean)
    spread = min(max((s["var"] or 0.0) - most * (s["noise"] or 0.0), most / 1000), most / 2)
    strength = most / spread - 1
    return hosts.withColumn("failure_rate", (F.col("n_failed") + F.lit(mean * strength)) / (F.col("n_docs") + F.lit(strength)))


def judge(docs: DataFrame, text: str = "text", host: str = "source", keep: list[str] | None = None,
          max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc`` (a struct of the columns in ``keep``, all by default), the
    :data:`MEASURES`, ``base_failed``, ``host_failure_rate`` and ``kept``.
    Null and empty texts fail for having no words; rows without a host form
    one host; repeated rows are judged alike; an empty table gives an empty
    result.
    """
    kept_columns = whole_row(docs if keep is None else docs.select(*[f"`{c}`" for c in keep]))
    m = docs.select(kept_columns.alias("doc"), F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("host"),
                    measures(F.col(f"`{text}`")).alias("m")).select("doc", "host", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = store(m.withColumn("base_failed", failed), "quality")
    bad = host_rates(judged, "host", "base_failed").where(F.col("failure_rate") > max_host_failures)
    # A host may own a large share of the documents: its verdict is repeated, and its documents are dealt over the copies.
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("part")
    dealt = judged.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(HOST_PARTS)).cast("int"))
    return (dealt.join(bad.select("host", "failure_rate", parts), ["host", "part"], "left")
            .select("doc", *MEASURES, "base_failed", F.col("failure_rate").alias("host_failure_rate"),
                    (~F.col("base_failed") & F.col("failure_rate").isNull()).alias("kept")))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs, text, host).where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of all documents, with their source as the host."""
    out = judge(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return out.select("doc.doc_id", *MEASURES, "base_failed", "kept", "host_failure_rate")
