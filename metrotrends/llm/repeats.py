"""Removal of passages that an earlier document has already, by prefix-free parsing.

Texts are parsed into phrases by triggers: of the rolling hashes inside a
string of 50 bytes the smallest marks its trigger, so equal strings always have
equal triggers, wherever they stand. A phrase is the text under one trigger
with 49 bytes more, so every string of 50 bytes lies whole within a phrase.
Sorting the suffixes of the distinct phrases, cut at 50 bytes, therefore puts
all equal strings of the corpus side by side without sorting the corpus, and
highly repetitive text shrinks to few phrases.

The work is split by trigger. First every block of documents learns which of
its triggers other documents have too; only phrases under those are sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotrends.llm.common import stage

SPAN = 50  # bytes of a string that counts as repeated
GRAM = 16  # bytes of a trigger
BLOCK_BYTES = 1_000_000  # small enough that a compressed block is no oversized row for the JVM
SLICE = 1 << 20
TRIGGER_SHARD, PHRASE_SHARD = 8_000_000, 2_500_000  # bytes of text per shard
SORTED = 200_000  # suffixes sorted at a time
CROWD = 5_000  # documents with one trigger from which its phrases are split into single strings
BLOCKS = "block long, ids binary, sizes binary, texts binary, n_bytes long"
NO_ID = np.iinfo(np.int64).max  # documents without an id come after all others


def pack_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents packed into compressed blocks, each small enough for one step of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            row = {"block": (part << 32) + number, "ids": np.array(ids, np.int64).tobytes(),
                   "sizes": np.array([len(t) for t in texts], np.int64).tobytes(),
                   "texts": zstandard.compress(b"".join(texts), 3), "n_bytes": size}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("block", pa.int64()), ("ids", pa.binary()), ("sizes", pa.binary()), ("texts", pa.binary()), ("n_bytes", pa.int64())]))

        for batch in batches:
            texts_in = batch.column("text").cast(pa.binary())
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), (x.as_py() or b"" for x in texts_in)):
                if texts and size + len(text) > block_bytes:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(NO_ID if doc_id is None else doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield block()

    return stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, BLOCKS), "document-blocks")


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 16 bytes from each position on."""
    n = len(data) - 7
    words = np.ndarray((n,), "<u8", data.tobytes(), strides=(1,)).copy()
    h = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += words[8:]
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


class Block:
    """A block's texts and their phrases: first string, number of strings, trigger and document of each."""

    def __init__(self, ids: bytes, sizes: bytes, texts: bytes):
        self.ids, self.sizes = np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int64)
        self.ends = np.cumsum(self.sizes)
        self.text = zstandard.decompress(texts)
        data = np.frombuffer(self.text, np.uint8)
        # Strings that would run over the end of their document don't count.
        tail = self.ends[:, None] - np.arange(1, SPAN)
        whole = np.ones(len(data), bool)
        whole[tail[tail >= (self.ends - self.sizes)[:, None]]] = False
        found = [self._phrases(data, whole, at) for at in range(0, len(data) - SPAN + 1, SLICE)]
        self.first, self.count, self.trigger = (np.concatenate(x) if found else np.empty(0, np.int64) for x in (zip(*found) if found else ((), (), ())))
        self.doc = np.searchsorted(self.ends, self.first, side="right")

    @staticmethod
    def _phrases(data: np.ndarray, whole: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        part = data[at:at + SLICE + SPAN - 1]
        hashes = gram_hashes(part)
        # The smallest hash of each string, its position in the low bits: equal hashes leave it to the first.
        low = (hashes & np.uint64(2**64 - 2 * SLICE)) | np.arange(len(hashes), dtype=np.uint64)
        reach, width = SPAN - GRAM + 1, 1
        while 2 * width <= reach:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        low = np.minimum(low[:len(low) - (reach - width)], low[reach - width:])
        where = (low & np.uint64(2 * SLICE - 1)).astype(np.int64)
        valid = whole[at:at + len(where)]
        begins = valid.copy()
        begins[1:] &= ~valid[:-1] | (where[1:] != where[:-1])
        ends = valid.copy()
        ends[:-1] &= ~valid[1:] | (where[1:] != where[:-1])
        first = np.flatnonzero(begins)
        # Smallest hashes are small numbers; mixed again, triggers spread evenly over the shards.
        trigger = hashes[where[first]] * np.uint64(0xD6E8FEB86659FD93)
        return first + at, np.flatnonzero(ends) + 1 - first, (trigger ^ (trigger >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)

    def triggers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct triggers in order, in how many documents each is (at most 255), and each phrase's place among them."""
        keys, place = np.unique(self.trigger, return_inverse=True)
        order = np.lexsort((self.doc, place))
        new = np.ones(len(order), bool)
        new[1:] = (place[order[1:]] != place[order[:-1]]) | (self.ids[self.doc[order[1:]]] != self.ids[self.doc[order[:-1]]])
        return keys, np.minimum(255, np.bincount(place[order[new]], minlength=len(keys))).astype(np.uint8), place

    def dictionary(self, shared: np.ndarray, crowded: np.ndarray) -> tuple[dict[bytes, int], list, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct phrases under shared triggers.

        Gives each phrase's number, its trigger, the smallest id that has it,
        and for every occurrence the phrase's number and the first string.
        Under crowded triggers each string of 50 bytes is a phrase by itself,
        so that no shard gets them all.
        """
        _, _, place = self.triggers()
        use = np.flatnonzero(shared[place])
        split = crowded[place[use]]
        first, count, keys, docs = self.first[use], self.count[use], self.trigger[use], self.doc[use]
        if split.any():
            many = np.flatnonzero(split)
            inner = np.concatenate([np.arange(n) for n in count[many]])
            more = np.repeat(first[many], count[many]) + inner
            first, docs = np.r_[first[~split], more], np.r_[docs[~split], np.repeat(docs[many], count[many])]
            own = np.array([hash_string(self.text[a:a + SPAN]) for a in more.tolist()], np.uint64)
            count, keys = np.r_[count[~split], np.ones(len(more), np.int64)], np.r_[keys[~split], own]
        numbers: dict[bytes, int] = {}
        text = self.text
        entry = np.fromiter((numbers.setdefault(text[a:b], len(numbers)) for a, b in zip(first.tolist(), (first + count + SPAN - 1).tolist())),
                            np.int64, len(first))
        key, owner = np.zeros(len(numbers), np.uint64), np.full(len(numbers), NO_ID)
        key[entry] = keys
        np.minimum.at(owner, entry, self.ids[docs])
        return numbers, [key, owner], entry, first, docs


def hash_string(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            yield row, Block(row["ids"], row["sizes"], row.pop("texts"))


def _rows(rows: list[dict], kinds: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))


def shared_triggers(blocks: DataFrame, shards: int, crowd: int) -> DataFrame:
    """Per block and shard, which of the block's triggers are in two documents or more, and which in a crowd."""
    kinds = [("shard", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("docs", pa.binary())]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(batches):
            keys, docs, _ = block.triggers()
            cuts = np.searchsorted(_shard(keys, shards), np.arange(shards + 1))
            yield _rows([{"shard": s, "block": row["block"], "keys": keys[a:b].tobytes(), "docs": docs[a:b].tobytes()}
                         for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a], kinds)

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(part["keys"]), np.uint64)
        _, place = np.unique(keys, return_inverse=True)
        docs = np.bincount(place, weights=np.frombuffer(b"".join(part["docs"]), np.uint8))[place]
        ends = np.cumsum(part["keys"].str.len().to_numpy() // 8)[:-1]
        bits = lambda x: [np.packbits(piece).tobytes() for piece in np.split(x, ends)]
        return pd.DataFrame({"block": part["block"], "shard": part["shard"], "answer": bits(docs >= 2), "crowded": bits(docs >= crowd)})

    sent = blocks.mapInArrow(send, "shard int, block long, keys binary, docs binary")
    return sent.groupBy("shard").applyInPandas(compare, "block long, shard int, answer binary, crowded binary")


def _unpack(block: Block, answers: list[dict], shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The answers of ``shared_triggers`` as flags over the block's distinct triggers."""
    keys = block.triggers()[0]
    cuts = np.searchsorted(_shard(keys, shards), np.arange(shards + 1))
    flags = np.zeros((2, len(keys)), bool)
    for x in answers:
        a, b = cuts[x["shard"]], cuts[x["shard"] + 1]
        for row, name in zip(flags, ("answer", "crowded")):
            row[a:b] = np.unpackbits(np.frombuffer(x[name], np.uint8), count=b - a)
    return flags[0], flags[1]


def sort_phrases(part: pd.DataFrame) -> pd.DataFrame:
    """Per phrase sent, which of its strings a document with a smaller id has.

    Suffixes of the shard's distinct phrases, cut at 50 bytes, are sorted;
    equal neighbours are one string, and the smallest id of its phrases is the first owner.
    """
    numbers: dict[bytes, int] = {}
    entry, owner, sizes = [], [], []
    for lengths, docs, texts in zip(part["lengths"], part["docs"], part["texts"]):
        text, ends = zstandard.decompress(texts), np.cumsum(np.frombuffer(lengths, np.uint8), dtype=np.int64).tolist()
        entry.append(np.fromiter((numbers.setdefault(text[a:b], len(numbers)) for a, b in zip([0, *ends], ends)), np.int64, len(ends)))
        owner.append(np.frombuffer(docs, np.int64))
        sizes.append(len(ends))
    entries, owners = np.concatenate(entry), np.concatenate(owner)
    first_owner = np.full(len(numbers), NO_ID)
    np.minimum.at(first_owner, entries, owners)
    text = b"".join(numbers)
    length = np.fromiter(map(len, numbers), np.int64, len(numbers))
    strings = length - SPAN + 1
    begin = np.cumsum(strings) - strings  # of each phrase's strings in the list of all
    suffix = np.repeat(np.cumsum(length) - length - begin, strings) + np.arange(strings.sum())
    phrase = np.repeat(np.arange(len(numbers), dtype=np.int32), strings)
    view = lambda kind: np.ndarray((len(text) - SPAN + 1,), kind, text, strides=(1,))
    # Suffixes are dealt by their first bytes, so that only a part of them is copied and sorted at a time.
    parts = 1 + len(suffix) // SORTED
    part_of = ((view("<u8")[suffix] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)
    earliest = np.empty(len(suffix), np.int64)
    for number in range(parts):
        mine = np.flatnonzero(part_of == number)
        if not len(mine):
            continue
        cut = view(f"S{SPAN}")[suffix[mine]]
        order = np.argsort(cut, kind="stable")
        mine, cut = mine[order], cut[order]
        new = np.r_[True, cut[1:] != cut[:-1]]
        earliest[mine] = np.minimum.reduceat(first_owner[phrase[mine]], np.flatnonzero(new))[np.cumsum(new) - 1]
    answers, at = [], 0
    for n in sizes:
        e, o = entries[at:at + n], owners[at:at + n]
        m = strings[e]
        inner = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m)
        answers.append(np.packbits(earliest[np.repeat(begin[e], m) + inner] < np.repeat(o, m)).tobytes())
        at += n
    return pd.DataFrame({"block": part["block"], "shard": part["shard"], "answer": answers, "crowded": None})


def repeated_strings(blocks: DataFrame, shards: int, phrase_shards: int) -> DataFrame:
    """Send the dictionary of every block (with its answers of ``shared_triggers``) to the shards and sort it there."""
    kinds = [("shard", pa.int32()), ("block", pa.int64()), ("lengths", pa.binary()), ("docs", pa.binary()), ("texts", pa.binary())]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(batches):
            numbers, (key, owner), *_ = block.dictionary(*_unpack(block, row["shared"], shards))
            phrases, shard = list(numbers), _shard(key, phrase_shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(phrase_shards + 1))
            rows = []
            for s in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
                mine = order[cuts[s]:cuts[s + 1]]
                texts = [phrases[i] for i in mine.tolist()]
                rows.append({"shard": s, "block": row["block"], "lengths": np.array([len(t) for t in texts], np.uint8).tobytes(),
                             "docs": owner[mine].tobytes(), "texts": zstandard.compress(b"".join(texts), 1)})
            yield _rows(rows, kinds)

    sent = blocks.mapInArrow(send, "shard int, block long, lengths binary, docs binary, texts binary")
    return sent.groupBy("shard").applyInPandas(sort_phrases, "block long, shard int, answer binary, crowded binary")


def cut_repeats(row: dict, block: Block, shards: int, phrase_shards: int) -> Iterator[tuple[int | None, int, int, int, bytes]]:
    """Per document of a block: id, bytes, bytes removed, runs removed, and the bytes that stay."""
    numbers, (key, owner), entry, first, docs = block.dictionary(*_unpack(block, row["shared"] or [], shards))
    strings = np.fromiter(map(len, numbers), np.int64, len(numbers)) - SPAN + 1
    shard = _shard(key, phrase_shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(phrase_shards + 1))
    begin = np.cumsum(strings) - strings
    flags = np.zeros(int(strings.sum()), bool)
    for x in row["repeated"] or []:
        mine = order[cuts[x["shard"]]:cuts[x["shard"] + 1]]
        m = strings[mine]
        inner = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m)
        flags[np.repeat(begin[mine], m) + inner] = np.unpackbits(np.frombuffer(x["answer"], np.uint8), count=int(m.sum()))
    m = strings[entry]
    inner = np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m)
    # A phrase that a smaller id of this very block has is repeated as a whole.
    gone = flags[np.repeat(begin[entry], m) + inner] | np.repeat(block.ids[docs] > owner[entry], m)
    at = (np.repeat(first, m) + inner)[gone]
    step = np.zeros(len(block.text) + 1, np.int8)  # no byte lies in more than 50 strings
    step[at] += 1
    step[at + SPAN] -= 1
    removed = np.cumsum(step[:-1], dtype=np.int8) > 0
    data = np.frombuffer(block.text, np.uint8)
    for doc_id, size, end in zip(block.ids.tolist(), block.sizes.tolist(), block.ends.tolist()):
        out = removed[end - size:end]
        runs = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
        kept = data[end - size:end][~out].tobytes() if runs else block.text[end - size:end]
        yield None if doc_id == NO_ID else doc_id, size, size - len(kept), runs, kept


def remove_repeats(docs: DataFrame, with_text: bool = True, block_bytes: int = BLOCK_BYTES, crowd: int = CROWD) -> DataFrame:
    """Per document (doc_id, n_bytes, n_removed, n_spans, kept_sha256, text): the text without repeated passages.

    A byte goes if a string of 50 bytes over it also starts in a document with
    a smaller id. Whole texts count, as UTF-8; what stays may hold parts of
    characters, so ``text`` is binary. Rows with equal ids don't repeat each
    other, rows without an id come last, null texts are empty. An empty table
    gives no rows.
    """
    blocks = pack_blocks(docs, block_bytes)
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    shards, phrase_shards = max(16, total // TRIGGER_SHARD), max(16, total // PHRASE_SHARD)
    answers = lambda found, name: found.groupBy("block").agg(F.collect_list(F.struct("shard", "answer", "crowded")).alias(name))
    shared = stage(answers(shared_triggers(blocks, shards, crowd), "shared"), "shared-triggers")
    known = blocks.join(shared.hint("shuffle_hash"), "block")
    repeated = answers(repeated_strings(known, shards, phrase_shards), "repeated")
    both = shared.join(stage(repeated, "repeated-strings"), "block", "left")
    kinds = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
    kinds += [("text", pa.binary())] if with_text else []

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _blocks(batches):
            rows = [(*x[:4], hashlib.sha256(x[4]).hexdigest(), x[4])[:len(kinds)] for x in cut_repeats(row, block, shards, phrase_shards)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), kinds)], names=[k for k, _ in kinds])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text binary" * with_text
    return blocks.join(both.hint("shuffle_hash"), "block", "left").mapInArrow(finish, schema)
