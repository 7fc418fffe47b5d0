"""Token counts with a shortcut for words that are one token.

Before any document is read, every vocabulary string that starts a word is
encoded alone; those that come back as one token are sent to the executors.
Words among them count as one without any merging, and only the rest is merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.tokens import BYTE_LETTERS, Memo, word_encoder, words_of
from cadence.sources.tables import read_table

#: Tokens that a document may have before it is marked.
LIMIT = 512


def whole_tokens(spec: str) -> list[str]:
    """Words (without their space) that a tokenizer encodes as one token after a space."""
    library = word_encoder(spec).library
    byte = {letter: b for b, letter in enumerate(BYTE_LETTERS)}
    words = []
    for token in library.get_vocab(with_added_tokens=False):
        try:
            text = bytes(byte[c] for c in token).decode()
        except UnicodeDecodeError:
            continue
        if text[0] == " " and text[1:].strip() == text[1:] != "":
            words.append(text)
    encoded = library.encode_batch(words, add_special_tokens=False)
    return [w[1:] for w, e in zip(words, encoded) if len(e.ids) == 1]


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    ``tokenizer`` is the .json file of a byte-level tokenizer; it is read here
    and sent along. Special strings inside texts count as the library counts
    them. Null and empty texts have no tokens. Repeated rows are counted each;
    an empty table gives an empty result; other columns are ignored.
    """
    spec = Path(tokenizer).read_text(encoding="utf-8")
    sent = docs.sparkSession.sparkContext.broadcast((spec, whole_tokens(spec)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, whole = sent.value
        encoder = word_encoder(spec)
        led = Memo(lambda w: len(encoder.word(w, " ")) // 4, dict.fromkeys(whole, 1))
        for batch in batches:
            n = []
            for value in batch.column(1):
                body = value.as_py()
                if encoder.has_special(body):
                    n.append(len(encoder.whole(body)) // 4)
                    continue
                first, *rest = words_of(body)
                n.append((len(encoder.word(first)) // 4 if first else 0) + sum(map(led.__getitem__, rest)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n, pa.int64())], ["key", "n_bytes", "n_tokens"])

    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{key}`").alias("key"), body.alias("text"), F.octet_length(body).cast("long").alias("n_bytes"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, marking those over :data:`LIMIT`."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    out = count_tokens(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")
    return out.withColumn("over_limit", F.col("n_tokens") > LIMIT)
