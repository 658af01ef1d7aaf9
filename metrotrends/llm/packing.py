"""Packing token streams into fixed-length training sequences by concatenate-and-cut.

One pass encodes the documents and notes each one's token offset within its
partition. Prefix sums over the partitions' totals then give every document
its offset in the whole corpus, and fixed windows over those offsets are the
sequences. A document that crosses a window's end continues in the next one,
with a boundary record for each piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrotrends.llm.common import stage
from metrotrends.llm.tokens import ByteEncoder

ENCODED = "part int, doc_id long, start long, tokens long, ids binary"


def encode(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Token ids of each document (unsigned 32-bit, little-endian) and its offset within its partition."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())  # bounded by the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = ByteEncoder(spec.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids, starts, counts = [], [], []
                for text in piece.column("text").to_pylist():
                    row = np.append(encoder.ids(text or ""), end_id)
                    ids.append(row.astype("<u4").tobytes())
                    starts.append(at)
                    counts.append(len(row))
                    at += len(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ids), pa.int32()), piece.column("doc_id"), pa.array(starts, pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(ids, pa.binary())], names=["part", "doc_id", "start", "tokens", "ids"])

    return stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ENCODED), "encoded-documents")


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's. Only the last sequence can be short. A null text is an empty
    one, which still has its end token; repeated rows are packed each for
    itself. ``ids`` holds the piece's token ids. An empty table gives no rows.
    """
    encoded = encode(docs, tokenizer_path, end_id)
    totals = encoded.groupBy("part").agg(F.sum("tokens").alias("n"))  # one row per input partition
    base = stage(totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base")), "partition-offsets")
    at = encoded.join(base, "part").withColumn("at", F.col("base") + F.col("start"))
    first, last = F.expr(f"at div {length}"), F.expr(f"(at + tokens - 1) div {length}")
    cut = at.select("doc_id", "tokens", "ids", "at", F.explode(F.sequence(first, last)).alias("sequence_id"))
    begin = F.greatest("at", F.col("sequence_id") * length)
    end = F.least(F.col("at") + F.col("tokens"), (F.col("sequence_id") + 1) * length)
    cut = cut.select("doc_id", (begin - F.col("at")).alias("start"), (end - begin).alias("length"), "ids",
                     F.col("tokens").alias("doc_tokens"), "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"))
    piece = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return cut.withColumn("ids", piece)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 in place of their token ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
