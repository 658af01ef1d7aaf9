"""Near-duplicate groups by min-max hashing, with every link confirmed on the full sets.

A document is the set of its five-word shingles. Each permutation of the
shingles gives two values of a signature, its smallest and its largest, so 64
permutations fill 32 bands of four. Documents that share a band and have
similar signatures form coarse groups; within these the full sets decide.

Equal sets count once. Within a group only the links that hold it together are
emitted, never all pairs. Members of a large group are compared with a few pivots
first; only those that no pivot reaches are compared with all others, part by part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotrends.llm.common import WordHashes, aligned, connected, free_name, small_batches, stage, unite, window_hashes

SHINGLE = 5
PERMUTATIONS = 64
BANDS = 32
BUCKET_ROWS = 4096
PIECE_SHINGLES = 500_000
PIVOTS = 4
# Signatures of sets with a similarity of 0.75 agree this much but for one pair in billions.
LEAST_AGREEMENT = 0.5
_rng = np.random.default_rng(9)
FACTORS = (_rng.integers(0, 2**31, PERMUTATIONS) * 2 + 1).astype(np.uint32)[:, None]
SHIFTS = _rng.integers(0, 2**32, PERMUTATIONS).astype(np.uint32)[:, None]
PROFILE = "n_shingles long, digest binary, signature binary, bands array<long>"


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of a text, hashed and sorted; fewer than five words are one shingle."""
    words = text.encode("utf-8", "replace").lower().split()
    return np.unique(window_hashes(hashes.of(words), min(SHINGLE, len(words)))) if words else np.empty(0, np.uint64)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of the set under each permutation."""
    short = (found ^ (found >> np.uint64(32))).astype(np.uint32)
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for at in range(0, len(short), 4096):
        values = short[at:at + 4096] * FACTORS + SHIFTS
        np.minimum(low, values.min(1), out=low)
        np.maximum(high, values.max(1), out=high)
    return np.column_stack([low, high])


def profile(docs: DataFrame) -> DataFrame:
    """``docs`` (row, doc_id, text) with set size, digest, signature and band keys of each text."""
    types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in small_batches(batches):
            columns: list[list] = [[], [], [], []]
            for text in part.column("text").to_pylist():
                found = shingles(text or "", hashes)
                values = signature(found)
                band = window_hashes(values.astype(np.uint64).ravel(), 4)[::4] + np.arange(BANDS, dtype=np.uint64)
                row = (len(found), xxhash.xxh3_128_digest(found.tobytes()), (values >> np.uint32(24)).astype(np.uint8).tobytes(),
                       band.view(np.int64) if len(found) else [])
                for column, value in zip(columns, row):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(c, t) for c, t in zip(columns, types))],
                                             names=[*part.schema.names, "n_shingles", "digest", "signature", "bands"])

    return docs.mapInArrow(run, f"row long, doc_id long, text string, {PROFILE}")


def large_group_links(rows: DataFrame, payload: str, most: int, alike: Callable[[list, list], np.ndarray]) -> tuple[DataFrame, DataFrame]:
    """Connect large groups through a few pivots, so that few members have to meet all others.

    ``rows`` are (label, node, weight, payload); ``alike`` tells which of some payloads
    are similar to which pivots. Returns links to a pivot, and ``units`` (unit,
    node, guest, payload) in which all pairs are still to be compared, but for those of
    two guests. Members known to be connected share one node there. Groups of a weight
    up to ``most`` are one unit. Larger ones are cut, and only what no pivot reaches is copied to every part.
    """
    sizes = rows.groupBy("label").agg(F.ceil(F.sum("weight") / most).cast("int").alias("pieces"))
    small = rows.join(sizes.filter("pieces = 1"), "label").select(F.col("label").alias("unit"), "node", F.lit(False).alias("guest"), payload)
    large = rows.join(sizes.filter("pieces > 1"), "label").withColumn("piece", F.pmod(F.xxhash64("node"), "pieces").cast("int"))
    large = stage(large.select("label", "pieces", "piece", "node", payload), "large-groups")
    first = [F.min_by(F.struct("node", payload), F.xxhash64("node", F.lit(k))) for k in range(PIVOTS)]
    pivots = stage(large.groupBy("label", "pieces").agg(F.array(*first).alias("p")).select("label", "pieces", F.posexplode("p").alias("number", "p")), "pivots")
    copies = pivots.select("label", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), "number", "p.*")
    unit = F.xxhash64("label", "piece")
    met = large.select("label", "piece", F.lit(-1).alias("number"), "node", payload).unionByName(copies).withColumn("unit", unit)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in aligned(batches, "unit", 200):
            unit, number = table.column("unit").to_numpy(), table.column("number").to_numpy()
            for i, j in stretches(unit):
                order = np.argsort(number[i:j], kind="stable") + i
                members, chosen = order[:-PIVOTS], order[-PIVOTS:]
                near = alike(table.column(payload).take(pa.array(members)).to_pylist(), table.column(payload).take(pa.array(chosen)).to_pylist())
                rows = table.select(["label", "node"]).take(pa.array(members)).combine_chunks()
                mask = pa.array(near @ (1 << np.arange(PIVOTS)), pa.int32())
                yield from rows.append_column("mask", mask).to_batches()

    marks = stage(met.repartition("unit").sortWithinPartitions("unit").mapInArrow(mark, "label long, node long, mask int"), "pivot-marks")
    reach = F.greatest(*(F.struct(F.sum(F.col("mask").bitwiseAND(1 << k)) / (1 << k), F.lit(k).alias("k")) for k in range(PIVOTS)))["k"]
    known = marks.groupBy("label").agg(reach.alias("number"), F.collect_set("mask").alias("masks"))
    grow = lambda seen, mask: F.when(seen.bitwiseAND(mask) != 0, seen.bitwiseOR(mask)).otherwise(seen)
    joined = F.aggregate(F.array_repeat(F.lit(0), PIVOTS), F.expr("shiftleft(1, number)"), lambda seen, _: F.aggregate("masks", seen, grow))
    main = known.select("label", "number", joined.alias("main"), F.exists("masks", lambda m: m.bitwiseAND(joined) == 0).alias("open"))
    main = main.join(pivots.select("label", "number", F.col("p.node").alias("pivot")), ["label", "number"])
    reached = stage(marks.join(main, "label").select("label", "node", "pivot", "open", (F.col("mask").bitwiseAND(F.col("main")) != 0).alias("known")), "reached")
    left = large.join(reached.filter("open").drop("open"), ["label", "node"])
    places = F.when(F.col("known"), F.array("piece")).otherwise(F.sequence(F.lit(0), F.col("pieces") - 1))
    left = left.select("label", F.col("piece").alias("own"), F.when(F.col("known"), F.col("pivot")).otherwise(F.col("node")).alias("node"), payload,
                       F.explode(places).alias("piece"))
    units = small.union(left.select(unit.alias("unit"), "node", (F.col("own") != F.col("piece")).alias("guest"), payload))
    return reached.filter("known").select(F.col("node").alias("a"), F.col("pivot").alias("b")), units


def stretches(keys: np.ndarray) -> list[tuple[int, int]]:
    """Where runs of equal neighbours begin and end."""
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return list(zip(cuts[:-1], cuts[1:]))


def signs_of(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)


def shared_bands(nodes: DataFrame) -> DataFrame:
    """(label, node) for every band that several nodes have.

    The optimizer takes exploded bands for no larger than ``nodes`` and would
    broadcast them through the driver, so the join is told to sort and merge.
    """
    bands = nodes.select("node", F.explode("bands").alias("label"))
    shared = bands.groupBy("label").agg(F.count("*").alias("n")).filter("n > 1")
    return bands.join(shared.hint("merge"), "label").select("label", "node")


def coarse_links(nodes: DataFrame) -> DataFrame:
    """Links that connect all nodes which share a band and have similar signatures."""
    rows = shared_bands(nodes).join(nodes.select("node", "signature").hint("merge"), "node")

    def alike(members: list[bytes], pivots: list[bytes]) -> np.ndarray:
        signs = signs_of(members)
        return np.column_stack([(signs == p).mean(1) >= LEAST_AGREEMENT for p in signs_of(pivots)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in aligned(batches, "unit"):
            unit, node, guest = (table.column(c).to_numpy() for c in ("unit", "node", "guest"))
            signs = signs_of(table.column("signature").to_pylist())
            new = np.r_[True, (unit[1:] != unit[:-1]) | (node[1:] != node[:-1])]
            root, step = np.maximum.accumulate(np.where(new, np.arange(len(node)), 0)), 1
            while True:
                left = np.flatnonzero(unit[:-step] == unit[step:])
                if not len(left):
                    break
                left = left[(root[left] != root[left + step]) & ~(guest[left] & guest[left + step])]
                near = (signs[left] == signs[left + step]).mean(1) >= LEAST_AGREEMENT
                unite(root, left[near], left[near] + step)
                step += 1
            other = np.flatnonzero(node != node[root])
            yield pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(node[root[other]])], names=["a", "b"])

    links, units = large_group_links(rows.withColumn("weight", F.lit(1)), "signature", BUCKET_ROWS, alike)
    return links.union(units.repartition("unit").sortWithinPartitions("unit", "node").mapInArrow(compare, "a long, b long"))


def confirmed_links(texts: DataFrame, least: int) -> DataFrame:
    """Links that connect all members of the coarse groups (label, node, n_shingles, text) whose full sets are similar enough."""
    def alike(members: list[str], pivots: list[str]) -> np.ndarray:
        hashes = WordHashes()
        fixed, near = [shingles(p, hashes) for p in pivots], np.zeros((len(members), len(pivots)), bool)
        for i, text in enumerate(members):
            mine = shingles(text, hashes)
            for k, other in enumerate(fixed):
                if least * max(len(mine), len(other)) <= 100 * min(len(mine), len(other)):
                    common = len(np.intersect1d(mine, other, assume_unique=True))
                    near[i, k] = 100 * common >= least * (len(mine) + len(other) - common)
        return near

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for table in aligned(small_batches(batches), "unit", 200):
            unit, node, guest = (table.column(c).to_numpy() for c in ("unit", "node", "guest"))
            texts = table.column("text").to_pylist()
            for a, b in stretches(unit):
                root = similar_sets([shingles(t, hashes) for t in texts[a:b]], node[a:b], guest[a:b], least)
                other = np.flatnonzero(node[a:b] != node[a:b][root])
                if len(other):
                    yield pa.RecordBatch.from_arrays([pa.array(node[a:b][other]), pa.array(node[a:b][root[other]])], names=["a", "b"])

    links, units = large_group_links(texts.withColumnRenamed("n_shingles", "weight"), "text", PIECE_SHINGLES, alike)
    return links.union(units.repartition("unit").sortWithinPartitions("unit", "node").mapInArrow(compare, "a long, b long"))


def similar_sets(sets: list[np.ndarray], node: np.ndarray, guest: np.ndarray, least: int) -> np.ndarray:
    """For each set the smallest position connected with it by sets that share ``least`` percent of their union.

    Sets of the same node are connected; two guests aren't compared.
    """
    size = np.array([len(s) for s in sets])
    order = np.argsort(-size, kind="stable")  # a set can only be similar to sets of nearly its size
    size, guest = size[order], guest[order]
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    starts = np.cumsum(size) - size
    mark = np.zeros(codes.max() + 1, bool)
    _, first, same = np.unique(node[order], return_index=True, return_inverse=True)
    root = first[same]
    for i in range(len(sets) - 1):
        end = int(np.searchsorted(-size, -least * size[i] / 100, side="right"))
        open_ = (root[i + 1:end] != root[i]) & ~(guest[i] & guest[i + 1:end])
        if not open_.any():
            continue
        mine = codes[starts[i]:starts[i] + size[i]]
        mark[mine] = True
        stop = starts[end - 1] + size[end - 1]
        common = np.add.reduceat(mark[codes[starts[i + 1]:stop]], starts[i + 1:end] - starts[i + 1], dtype=np.int64)
        mark[mine] = False
        found = np.flatnonzero(open_ & (100 * common >= least * (size[i] + size[i + 1:end] - common))) + i + 1
        unite(root, np.full(len(found), i), found)
    best = np.full(len(sets), len(sets))
    np.minimum.at(best, root, order)
    out = np.empty(len(sets), np.int64)
    out[order] = best[root]
    return out


def group_near_copies(docs: DataFrame, least: int = 75) -> DataFrame:
    """For each row of ``docs`` (row, doc_id, text): n_shingles, component_id and whether it is the first of its group.

    Documents are linked if their sets share at least ``least`` percent of
    their union, and grouped by links. The group's id is its smallest doc_id;
    rows without an id come last. Documents without words form groups of their
    own, each kept. An empty table gives no rows.
    """
    known = stage(profile(docs), "shingle-profiles")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "row")).alias("first")
    full = known.filter("n_shingles > 0")
    nodes = stage(full.groupBy("digest").agg(F.min("row").alias("node"), first, F.first("signature").alias("signature"),
                                             F.first("bands").alias("bands")), "shingle-sets")
    groups = connected(coarse_links(nodes))
    members = known.select(F.col("row").alias("node"), "n_shingles", "text").join(groups, "node")
    labels = connected(confirmed_links(members, least))
    named = nodes.select("digest", "node", "first").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    named = stage(named.select("digest", "label", "first"), "set-groups")
    best = named.groupBy("label").agg(F.min("first").alias("first"))
    found = named.select("digest", "label").join(best, "label").select(F.col("digest").alias("of"), "first")
    found = found.hint("merge")  # a row for each text: not to be broadcast
    rows = known.select("row", "doc_id", "n_shingles", "digest").join(found, (F.col("digest") == F.col("of")) & (F.col("n_shingles") > 0), "left")
    alone = F.col("first").isNull()
    return rows.select("row", "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
                       (alone | (F.col("row") == F.col("first.row"))).alias("is_first"))


def mark_near_copies(docs: DataFrame, least: int = 75) -> DataFrame:
    """Per document doc_id, n_shingles, component_id and kept (its id is the group's)."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = group_near_copies(rows, least)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, least: int = 75) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns unchanged."""
    number = free_name(docs, "row_number")
    whole = stage(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    rows = whole.select(F.col(number).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    lost = group_near_copies(rows, least).filter("not is_first").select(F.col("row").alias(number))
    return whole.join(lost, number, "left_anti").drop(number)
