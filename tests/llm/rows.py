"""Rows that the operator tests share. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, doc string"

#: Odd texts: none, empty, blank, one word, loose white space, controls, other scripts, very long words.
ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "Word", "word ", " word", "two  spaces", "tab\tand\nline  end \n x", "a\x0bb\x0cc\rd",
    "it's we'll O'Neil 12345 3,14 a_b-c", "Straße ÉCOLE niño 中文字 текст 🙂🙂 éa", "x y z ́w", "control \x1c\x1f here\x00end",
    "<|endoftext|>", "before  <|endoftext|> after<|startoftext|>", "z" * 5000, "ab " * 4000, "long\n" * 3000,
    "the quick brown fox jumps over the lazy dog. " * 40,
]


def documents(spark: SparkSession, texts, hosts=None) -> DataFrame:
    """Documents numbered from 0 whose other columns clash with names that operators return."""
    rows = [(i, t, None, hosts[i] if hosts else "h", None, "yes", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd texts, each once more under a later id, and one row repeated whole."""
    docs = documents(spark, ODD_TEXTS * 2)
    return docs.unionByName(docs.where("doc_id = 12"))
