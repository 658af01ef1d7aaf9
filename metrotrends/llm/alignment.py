"""Aligning the tokens that two tokenizers make of the same text.

Both token sequences are arrays of byte offsets at which tokens end. Where the
two agree token by token, their indexes differ by a constant shift, and runs of
growing length are compared at once. Only where they disagree are tokens taken
one by one, up to the next offset at which both end; the shift is then a new one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotrends.llm.common import small_batches, stage
from metrotrends.llm.tokens import ByteEncoder, PieceTable, sentence_pieces

BLOCK_BYTES = 4_000_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK = pa.schema([("row", pa.list_(pa.int64())), ("doc_id", pa.list_(pa.int64())), *((c, pa.list_(pa.int64())) for c in COUNTS),
                   ("groups_sha256", pa.list_(pa.string())), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
BLOCK_DDL = ("row array<long>, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
             "groups_sha256 array<string>, links binary, pairs array<long>, counts array<long>")
DOC_DDL = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, rare binary"


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links between two token sequences over the same bytes, as pairs of indexes in order of place.

    Tokens are linked if their byte ranges overlap. Both arrays rise and have the same last value.
    """
    ends_a, ends_b = np.append(ends_a, -1), np.append(ends_b, -2)  # where a run must stop
    a, b = ends_a.tolist(), ends_b.tolist()
    bytes_a, bytes_b = ends_a.tobytes(), ends_b.tobytes()
    at_a, at_b, lengths = [], [], []
    i = j = 0
    while i < len(a) - 1:
        x, y = a[i], b[j]
        if x == y:
            start, step = i, 4
            i, j = i + 1, j + 1
            while bytes_a[8 * i:8 * (i + step)] == bytes_b[8 * j:8 * (j + step)]:
                i, j, step = i + step, j + step, 2 * step
            while step > 4:
                step //= 2
                if bytes_a[8 * i:8 * (i + step)] == bytes_b[8 * j:8 * (j + step)]:
                    i, j = i + step, j + step
            while a[i] == b[j]:
                i, j = i + 1, j + 1
            at_a.append(start)
            at_b.append(j - i + start)
            lengths.append(i - start)
            continue
        while x != y:
            at_a.append(i)
            at_b.append(j)
            lengths.append(1)
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        at_a.append(i)
        at_b.append(j)
        lengths.append(1)
        i, j = i + 1, j + 1
    lengths = np.array(lengths, np.int64)
    steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(np.array(at_a, np.int64), lengths) + steps, np.repeat(np.array(at_b, np.int64), lengths) + steps


@dataclass
class Side:
    """Tokens of several texts in a row: their ids, how many each text has, and where each ends."""

    ids: np.ndarray
    counts: np.ndarray
    ends: np.ndarray


class Aligner:
    """Encodes texts with both tokenizers and links the tokens."""

    def __init__(self, byte_json: str, piece_model: bytes) -> None:
        self.first = ByteEncoder(byte_json)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = self.first.pieces(), sentence_pieces(self.second)
        self.tables = tuple(PieceTable(p) for p in pieces)
        self.size_b = len(pieces[1])
        self.names = PieceTable([f"{i}{mark}".encode() for p, marks in zip(pieces, (",|", ",;")) for i in range(len(p)) for mark in marks])
        self.names_b = 2 * len(pieces[0])

    def encode(self, texts: list[str]) -> tuple[Side, Side]:
        """Both token sequences of each text. Texts that either does not restore have no tokens."""
        whole = [" " + t if t else "" for t in texts]
        ids = [[self.first.ids(t, specials=False) for t in whole],
               [np.array(x, np.uint32) for x in self.second.encode([t[1:] for t in whole], num_threads=1)]]
        raw = [t.encode() for t in whole]
        good = np.array([bool(t) for t in raw])
        sides = []
        for rows, table in zip(ids, self.tables):
            flat, counts = np.concatenate(rows).astype(np.int64), np.array([len(r) for r in rows])
            ends = np.concatenate([[0], np.cumsum(table.lengths[flat])])[np.cumsum(counts)]
            joined = table.join(flat)
            good &= [bytes(joined[e - n:e]) == r for e, n, r in zip(ends.tolist(), np.diff(ends, prepend=0).tolist(), raw)]
            sides.append((flat, counts))
        out = []
        for (flat, counts), table in zip(sides, self.tables):
            flat = flat[np.repeat(good, counts)]
            out.append(Side(flat, np.where(good, counts, 0), np.cumsum(table.lengths[flat])))
        return out[0], out[1]

    def block(self, rows: list[int], doc_ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
        """One row for all the texts: counts and digest of each, every link, and how often each pair of ids is linked."""
        a, b = self.encode(texts)
        at_a, at_b = align(a.ends, b.ends)
        upto_a = np.cumsum(a.counts)
        upto = np.searchsorted(at_a, upto_a)  # links before the end of each text
        closes = a.ends[at_a] == b.ends[at_b]
        groups = np.concatenate([[0], np.cumsum(closes)])[upto]
        linked = pa.array(a.ids[at_a] * self.size_b + b.ids[at_b]).dictionary_encode()
        pairs, codes = linked.dictionary.to_numpy(), linked.indices.to_numpy()
        values = {"row": rows, "doc_id": doc_ids, "n_a": a.counts, "n_b": b.counts, "n_groups": np.diff(groups, prepend=0),
                  "n_links": np.diff(upto, prepend=0), "groups_sha256": self.digests(a, b, at_a[closes] + 1, at_b[closes] + 1),
                  "links": codes.astype("<u4").tobytes(), "pairs": pairs, "counts": np.bincount(codes, minlength=len(pairs))}
        return pa.RecordBatch.from_arrays([pa.array([values[f.name]], f.type) for f in BLOCK], schema=BLOCK)

    def digests(self, a: Side, b: Side, upto_a: np.ndarray, upto_b: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; ``upto`` counts the tokens through each group."""
        own_a, own_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
        last_a, last_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
        last_a[upto_a - 1] = last_b[upto_b - 1] = 1
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        order[np.arange(len(a.ids)) + np.repeat(upto_b - own_b, own_a)] = 2 * a.ids + last_a
        order[np.arange(len(b.ids)) + np.repeat(upto_a, own_b)] = self.names_b + 2 * b.ids + last_b
        written = self.names.join(order)
        ends = np.concatenate([[0], np.cumsum(self.names.lengths[order])])[np.cumsum(a.counts + b.counts)]
        return [hashlib.sha256(written[start:end - 1]).hexdigest() if end > start else ""
                for start, end in zip([0, *ends.tolist()], ends.tolist())]


def link_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """One row per few megabytes of ``docs``: the token links of its texts, staged."""
    with open(byte_tokenizer, encoding="utf-8") as f, open(piece_tokenizer, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))  # bounded by the vocabularies

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files.value)
        for part in small_batches(batches, 10_000, BLOCK_BYTES):
            yield aligner.block(*(part.column(c).to_pylist() for c in ("row", "doc_id", "text")))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stage(rows.mapInArrow(run, BLOCK_DDL), "token-links", most_rows=4)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How many links hold each id pair (``pair``, ``n``)."""
    return blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("n"))


def compare_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, frequent: int = 1_000_000) -> DataFrame:
    """Per document, how its tokens under two tokenizers correspond.

    Byte offsets at which both end a token cut the tokens into groups. ``n_best`` counts
    the links whose id pair is the most linked one of its second id, over all documents;
    ``count_sum`` adds up the pairs' counts over the links. Texts that are null or empty,
    or that a tokenizer does not restore, have no tokens: zeros, and an empty digest.
    Repeated rows count each for itself. An empty table gives no rows.

    Counts of the ``frequent`` commonest pairs are sent to every task; those of the others are joined.
    """
    spark = docs.sparkSession
    blocks = link_tokens(docs, byte_tokenizer, piece_tokenizer)
    with open(piece_tokenizer, "rb") as g:
        size_b = sentencepiece.SentencePieceProcessor(model_proto=g.read()).get_piece_size()
    second = (F.col("pair") % size_b).alias("second")
    counts = stage(pair_counts(blocks), "pair-counts")
    top = counts.groupBy(second).agg(F.max("n").alias("top"))
    counts = stage(counts.select("pair", "n", second).join(top, "second").select("pair", "n", (F.col("n") == F.col("top")).alias("best")), "pair-ranks")
    head = counts.orderBy(F.desc("n"), "pair").limit(frequent).toPandas().sort_values("pair")  # at most `frequent` rows
    known = spark.sparkContext.broadcast(tuple(head[c].to_numpy() for c in ("pair", "n", "best")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, best = known.value
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                pairs, links = row["pairs"].values.to_numpy(), np.frombuffer(row["links"].as_buffer(), "<u4")
                place = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
                common = keys[place] == pairs
                upto = np.cumsum(row["n_links"].values.to_numpy())
                total = lambda of: np.diff(np.concatenate([[0], np.cumsum(of[links])])[upto], prepend=0)
                found = {c: row[c].values for c in ("row", "doc_id", *COUNTS, "groups_sha256")}
                found["n_best"] = pa.array(total((common & best[place]).astype(np.int64)))
                found["count_sum"] = pa.array(total(np.where(common, sizes[place], 0)))
                rare = ~common[links]
                cuts = np.concatenate([[0], np.cumsum(rare)])[upto]
                left = pairs[links[rare]]
                found["rare"] = pa.array([left[i:j].tobytes() for i, j in zip([0, *cuts.tolist()], cuts.tolist())], pa.binary())
                names = [c.split()[0] for c in DOC_DDL.split(", ")]
                yield pa.RecordBatch.from_arrays([found[c] for c in names], names=names)

    found = blocks.mapInArrow(run, DOC_DDL)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if len(head) < frequent:
        return found.select(columns)
    found = stage(found, "token-counts")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rare in zip(batch.column("row").to_pylist(), batch.column("rare")):
                pairs, times = np.unique(np.frombuffer(rare.as_buffer(), np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), row)), pa.array(pairs), pa.array(times)], names=["row", "pair", "times"])

    rare = found.filter(F.length("rare") > 0).select("row", "rare").mapInArrow(unpack, "row long, pair long, times long").join(counts, "pair")
    more = rare.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                                   F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    whole = found.join(more, "row", "left")
    return whole.select(*columns[:5], *((F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in (("n_best", "more_best"), ("count_sum", "more_sum"))),
                        "groups_sha256")
