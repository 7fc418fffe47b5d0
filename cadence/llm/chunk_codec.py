"""Encoding and decoding with chunks that documents share.

A rolling hash of the last bytes decides where chunks end, so equal passages
fall into equal chunks wherever they stand in a document. A chunk is encoded
once and remembered by the process that met it. Cuts may fall inside a word:
each chunk leaves its broken words at both ends open, and at every join the
word is put together again and encoded as a whole, which makes the result
equal to that of the whole text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.tokens import Memo, word_encoder
from cadence.sources.tables import read_table

#: A cut follows when this many leading bits of the rolling hash are 0: a chunk has 512 bytes on average.
CUT_BITS = 9
#: Chunks remembered per process, and the largest one, in bytes.
CHUNKS = 20_000
LARGEST_CHUNK = 4096
#: A fixed random number for each byte value.
_GEAR = np.random.default_rng(17).integers(0, 2**32, 256, dtype=np.uint32)
_GAPS = b" \t\n\r\x0b\x0c"


def cut_points(data: bytes) -> list[int]:
    """Where chunks of ``data`` end. Only the 16 bytes before a cut decide it."""
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for reach in (1, 2, 4, 8):
        h[reach:] = h[reach:] + (h[:-reach] << np.uint32(reach))
    cuts = (np.flatnonzero(h >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist()
    return cuts if cuts and cuts[-1] == len(data) else [*cuts, len(data)]


class ChunkCodec:
    """Ids and decoded text of whole texts for a tokenizer that drops white space."""

    def __init__(self, spec: str):
        self.encoder = word_encoder(spec)
        if not self.encoder.lowers:
            raise ValueError("this tokenizer keeps white space")
        self.words = Memo(lambda w: self.encoder.word(w.decode()))
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        library = self.encoder.library
        self.plain = library.decoder is None
        self.tokens = [library.id_to_token(i) or "" for i in range(library.get_vocab_size())]

    def chunk(self, data: bytes) -> tuple[bytes, bytes, bytes] | None:
        """The broken first word, ids of the whole words, and the broken last word; None without white space."""
        if data in self.chunks:
            return self.chunks[data]
        words = data.split()
        if len(words) < 2 and data[0] not in _GAPS and data[-1] not in _GAPS and len(data.strip()) == len(data):
            out = None
        else:
            head = words.pop(0) if data[0] not in _GAPS else b""
            tail = words.pop() if words and data[-1] not in _GAPS else b""
            out = head, b"".join(map(self.words.__getitem__, words)), tail
        if len(data) <= LARGEST_CHUNK:
            if len(self.chunks) >= CHUNKS:
                self.chunks.clear()
            self.chunks[data] = out
        return out

    def encode(self, text: str) -> bytes:
        """Packed ids of ``text``."""
        data, at, ids, broken = text.encode(), 0, [], []
        for end in cut_points(data) if data else []:
            part = self.chunk(data[at:end])
            if part is None:
                broken.append(data[at:end])
            else:
                if word := b"".join([*broken, part[0]]):
                    ids.append(self.words[word])
                ids.append(part[1])
                broken = [part[2]]
            at = end
        if word := b"".join(broken):
            ids.append(self.words[word])
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.plain:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.encoder.library.decode(numbers, skip_special_tokens=False)


def encode_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                     digests: bool = False) -> DataFrame:
    """``key``, ``n_tokens``, ``ids`` and ``decoded`` of every row.

    ``ids`` holds little-endian unsigned 32-bit integers. With ``digests`` the
    two last columns are the SHA-256 of the ids and of the decoded UTF-8 text.
    Null texts count as empty and have no ids. Repeated rows are encoded each;
    an empty table gives an empty result; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChunkCodec(sent.value)
        for batch in batches:
            n, ids, decoded = [], [], []
            for value in batch.column(1):
                out = codec.encode(value.as_py())
                back = codec.decode(out)
                n.append(len(out) // 4)
                ids.append(hashlib.sha256(out).hexdigest() if digests else out)
                decoded.append(hashlib.sha256(back.encode()).hexdigest() if digests else back)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string() if digests else pa.binary()), pa.array(decoded, pa.string())],
                ["key", "n_tokens", "ids", "decoded"])

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, n_tokens long, ids {'string' if digests else 'binary'}, decoded string").withColumnRenamed("key", key)


def document_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of all documents, to compare runs and machines."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    out = encode_documents(read_table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json", digests=True)
    return out.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})
