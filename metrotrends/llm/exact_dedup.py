"""Exact deduplication against a minimal perfect hash of the digests seen before.

Texts are equal when they match after all ASCII white space is removed. Of
equal texts the one with the most characters stays, then the smallest id.

An index of earlier digests is a table of shards. Each shard is a minimal
perfect hash (levels of bit arrays, each placing the keys that meet no other
key there) whose slots hold the full digest, the locator of the document that
stays, and the group's size. A new digest is looked up in its shard and
compared byte by byte; digests that aren't members form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrotrends.llm.common import BLANKS, free_name, stage

KEYS_PER_SHARD = 32768
LEAST_SHARDS = 64
NO_ID = -2**63  # stands for a missing id inside the index
GROUP = "digest binary, keep_chars long, keep_id long, keep_row long, group_size long"
INDEX = "shard int, levels array<binary>, digests binary, keep_chars binary, keep_id binary, keep_row binary, sizes binary"


class PerfectHash:
    """A minimal perfect hash over distinct 32-byte digests, as levels of packed bits."""

    def __init__(self, levels: list[bytes]):
        self.bits = [np.unpackbits(np.frombuffer(x, np.uint8)) for x in levels]
        below = np.cumsum([0, *(int(b.sum()) for b in self.bits)])
        self.ranks = [np.cumsum(b, dtype=np.int64) - 1 + start for b, start in zip(self.bits, below)]

    @staticmethod
    def places(words: np.ndarray, level: int, size: int) -> np.ndarray:
        x = words[:, level % 4] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, words: np.ndarray) -> list[bytes]:
        levels = []
        while len(words):
            size = max(64, 2 * len(words) // 8 * 8)
            at = cls.places(words, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            words = words[~alone[at]]
        return levels

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1; a key that was never added may get any slot."""
        out = np.full(len(words), -1, np.int64)
        open_ = np.arange(len(words))
        for level, (bits, ranks) in enumerate(zip(self.bits, self.ranks)):
            at = self.places(words[open_], level, len(bits))
            hit = bits[at] == 1
            out[open_[hit]] = ranks[at[hit]]
            open_ = open_[~hit]
        return out


def _words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, digests)), np.uint64).reshape(-1, 4)


def digests(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """Row number, id, digest and length of every document, staged so that row numbers hold still."""
    row = F.monotonically_increasing_id() if row is None else row
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(F.regexp_replace(text, BLANKS + "+", "").cast("binary"), 256))
    return stage(docs.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                             digest.alias("digest"), F.char_length(text).cast("long").alias("chars")), "digests")


def groups(rows: DataFrame) -> DataFrame:
    """One row per distinct digest: the document that stays and how many share it. Combines before the shuffle."""
    best = F.min(F.struct((-F.col("chars")).alias("c"), F.col("doc_id").isNull().alias("n"), "doc_id", "row"))
    out = rows.groupBy("digest").agg(best.alias("b"), F.count("*").alias("group_size"))
    return out.select("digest", (-F.col("b.c")).alias("keep_chars"), F.coalesce("b.doc_id", F.lit(NO_ID)).alias("keep_id"),
                      F.col("b.row").alias("keep_row"), "group_size")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """The lookup table over the groups of earlier documents, one row per shard; may be written and kept."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        words = _words(part.digest)
        levels = PerfectHash.build(words)
        order = np.argsort(PerfectHash(levels).slots(words))
        column = lambda name: part[name].to_numpy(np.int64)[order].tobytes()
        return pd.DataFrame([{"shard": part.shard.iloc[0], "levels": levels, "digests": words[order].tobytes(),
                              "keep_chars": column("keep_chars"), "keep_id": column("keep_id"),
                              "keep_row": column("keep_row"), "sizes": column("group_size")}])

    return history.select("*", _shard(shards)).groupBy("shard").applyInPandas(build, INDEX)


def merge(index: DataFrame, arrivals: DataFrame, shards: int) -> DataFrame:
    """All groups after the arrivals: members update their slot's winner and size, the rest are new groups."""

    def look_up(known: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        new = new[["digest", "keep_chars", "keep_id", "keep_row", "group_size"]]
        if known.empty:
            return new
        row = known.iloc[0]
        stored = np.frombuffer(row.digests, np.uint64).reshape(-1, 4)
        names = ("keep_chars", "keep_id", "keep_row", "sizes")
        chars, ids, rows, sizes = (np.frombuffer(row[n], np.int64).copy() for n in names)
        member = np.zeros(len(new), bool)
        if len(new):
            words = _words(new.digest)
            slot = PerfectHash(list(row.levels)).slots(words)
            member = (slot >= 0) & (stored[slot] == words).all(axis=1)
            at, mine = slot[member], new[member]
            sizes[at] += mine.group_size.to_numpy()
            rank = lambda i: np.where(i == NO_ID, np.iinfo(np.int64).max, i)  # documents without an id come last
            c, i, r = (mine[n].to_numpy(np.int64) for n in names[:3])
            better = (c > chars[at]) | ((c == chars[at]) & ((rank(i) < rank(ids[at])) | ((i == ids[at]) & (r < rows[at]))))
            for old, fresh in ((chars, c), (ids, i), (rows, r)):
                old[at[better]] = fresh[better]
        seen = pd.DataFrame({"digest": [x.tobytes() for x in stored], "keep_chars": chars, "keep_id": ids,
                             "keep_row": rows, "group_size": sizes})
        return pd.concat([seen, new[~member]]) if not member.all() else seen

    new = arrivals.select("*", _shard(shards))
    return index.groupBy("shard").cogroup(new.groupBy("shard")).applyInPandas(look_up, GROUP)


def find_copies(rows: DataFrame, earlier: Column) -> DataFrame:
    """Every row of ``digests`` with its group's winner and size.

    ``earlier`` says which documents were loaded before: the index is built
    from them and the others are looked up. The result doesn't depend on it.
    """
    past = stage(groups(rows.filter(earlier)), "seen-digests")
    shards = max(LEAST_SHARDS, -(-past.count() // KEYS_PER_SHARD))
    merged = merge(build_index(past, shards), groups(rows.filter(~F.coalesce(earlier, F.lit(False)))), shards)
    return rows.join(stage(merged, "digest-groups"), "digest")


def first_half(rows: DataFrame) -> Column:
    """Ids are given in order of arrival: those up to the middle of their range count as loaded earlier."""
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.coalesce(F.col("doc_id") <= ((low or 0) + (high or 0)) // 2, F.lit(False))


def mark_copies(docs: DataFrame) -> DataFrame:
    """For every document: the id that stays for its text, the group's size, and whether it is the one.

    A null text counts as empty, and empty texts are equal to each other.
    Repeated rows are copies like any other: exactly one row of a group is
    kept. A document without an id stays only if no copy of equal length has
    one, and is then named by a null ``keep_id``. An empty table gives no rows.
    """
    rows = digests(docs)
    found = find_copies(rows, first_half(rows))
    return found.select("doc_id", F.when(F.col("keep_id") != NO_ID, F.col("keep_id")).alias("keep_id"), "group_size",
                        (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    number = free_name(docs, "row_number")
    whole = stage(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    rows = digests(whole, F.col(number))
    lost = find_copies(rows, first_half(rows)).filter(F.col("row") != F.col("keep_row")).select(F.col("row").alias(number))
    return whole.join(stage(lost, "copies"), number, "left_anti").drop(number)
