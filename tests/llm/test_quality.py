"""Repeated windows of words."""

from pyspark.sql import functions as F

from cadence.llm import quality


def test_windows_with_almost_equal_hashes_differ(spark, monkeypatch):
    # Words are numbers that stand for their own hash; a window's hash is that of its first word.
    monkeypatch.setattr(quality.F, "xxhash64", lambda first, *others: first.cast("long"))
    text = " ".join(map(str, range(1000, 1060)))
    row = spark.createDataFrame([(text,)], "text string").select(quality._repeated_words(F.split("text", " ")).alias("n")).first()
    assert row.n == 0
