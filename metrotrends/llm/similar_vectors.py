"""Near copies among embeddings: inverted lists, product-quantised residuals, exact cosines.

Every vector is filed under its nearest list centre. It is compared with its own
list and with others whose centres are almost as near. There, distances between
the vector and the stored codes, read from tables, rule out most of the list; the
bound on each code's error makes sure that no close vector is ruled out. Exact
cosines decide about the rest.

Centres also lie where the sample is densest. All vectors within half the linking
distance of a centre are links of one another, so a huge group of near copies is
counted, not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrotrends.llm.common import connected, stage, unite

SUBSPACES, CODES = 8, 256
SAMPLE = 16_384
LIST_ROWS = 2_000
MOST_LISTS = 2_048
BLOCK_ROWS = 8_192
QUERIES = 256
# Cosines with the centres of a pair's two lists differ by more than this about once in 10,000 pairs at a cosine of 0.95.
SLACK = 0.2
ROUNDING = 1e-6


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The index of each row's nearest centre."""
    half = (centres * centres).sum(1) / 2
    return np.concatenate([(rows[i:i + 4096] @ centres.T - half).argmax(1) for i in range(0, len(rows), 4096)])


def k_means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 4) -> np.ndarray:
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        own = nearest(rows, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def dense_spots(rows: np.ndarray, least: float, smallest: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres of groups of at least ``smallest`` similar unit vectors, and which rows belong to none."""
    free, spots = np.ones(len(rows), bool), []
    crowd = np.concatenate([(rows[i:i + 1024] @ rows.T >= least).sum(1) for i in range(0, len(rows), 1024)])
    for i in np.argsort(-crowd, kind="stable"):
        if crowd[i] < smallest:
            break
        if free[i]:
            near = rows @ rows[i] >= least
            centre = units(rows[near].mean(0, keepdims=True))[0]
            free &= ~near & (rows @ centre < least)
            spots.append(centre)
    return np.array(spots, rows.dtype).reshape(-1, rows.shape[1]), free


@dataclass
class Quantiser:
    """List centres (unit vectors) and, for each part of a residual, its code words."""

    centres: np.ndarray
    parts: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, least: float, seed: int = 5) -> Quantiser:
        rng, rows = np.random.default_rng(seed), units(sample.astype(np.float64)).astype(np.float32)
        spots, free = dense_spots(rows, least, max(8, len(rows) // 1000))
        rest = rows[free] if free.any() else rows[:1]
        found = k_means(rest, lists, rng)
        centres = np.concatenate([spots, units(found[np.linalg.norm(found, axis=1) > 0])])
        residuals = rows - centres[nearest(rows, centres)]
        parts = [p for p in np.array_split(np.arange(rows.shape[1]), SUBSPACES) if len(p)]
        return cls(centres, parts, [k_means(residuals[:, p], CODES, rng) for p in parts])

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each part, and how far the coded vector is from the residual."""
        codes = np.column_stack([nearest(residuals[:, p], w) for p, w in zip(self.parts, self.words)])
        loss = sum(((residuals[:, p] - w[codes[:, k]]) ** 2).sum(1) for k, (p, w) in enumerate(zip(self.parts, self.words)))
        return codes, np.sqrt(loss)

    def distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances between residuals and coded vectors, summed from one table per part."""
        total = np.zeros((len(residuals), len(codes)), np.float32)
        for k, (p, w) in enumerate(zip(self.parts, self.words)):
            mine = residuals[:, p]
            table = (mine * mine).sum(1)[:, None] + (w * w).sum(1) - 2 * mine @ w.T
            total += np.take(table, codes[:, k], axis=1)
        return total


class Block:
    """Part of a list: its vectors, against which others are compared.

    ``alone`` marks vectors away from the centre. The others are known to be links of one another.
    """

    def __init__(self, of: int, number: int, quantiser: Quantiser, least: float, rows: dict[str, np.ndarray]) -> None:
        self.of, self.number, self.quantiser, self.least, self.rows = of, number, quantiser, least, rows
        self.exact = rows["vector"]
        self.codes, loss = quantiser.encode((self.exact - quantiser.centres[of]).astype(np.float32))
        self.limit = ((np.sqrt(2 - 2 * least) + loss + 1e-3) ** 2).astype(np.float32)
        self.counts = np.zeros(len(self.exact), np.int64)

    def compare(self, rows: dict[str, np.ndarray], own: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many links each row has here, and pairs of ``group`` numbers that connect what is linked.

        ``own`` rows are those of this block. Pairs that another comparison covers are left out.
        """
        counts = np.zeros(len(rows["node"]), np.int64)
        group = np.concatenate([self.rows["group"], rows["group"]])
        names, place = np.unique(group, return_inverse=True)
        root, here = np.arange(len(names)), place[:len(self.exact)]
        for at in range(0, len(counts), QUERIES):
            part = {c: v[at:at + QUERIES] for c, v in rows.items()}
            far = self.quantiser.distances((part["vector"] - self.quantiser.centres[self.of]).astype(np.float32), self.codes)
            maybe = np.flatnonzero((far <= self.limit).any(0))
            hits = part["vector"] @ self.exact[maybe].T >= self.least
            if own:
                hits &= ~self.rows["alone"][maybe] | (part["node"][:, None] < self.rows["node"][maybe])
            else:
                fellow = (part["list"] == self.of) & (part["block"] > self.number)
                hits &= ~(fellow[:, None] & self.rows["alone"][maybe])
            counts[at:at + QUERIES] = hits.sum(1)
            self.counts[maybe] += hits.sum(0)
            a, b = np.nonzero(hits)
            new = np.ones(len(a), bool)
            new[1:] = np.diff(a) != 0
            new[np.unique(b, return_index=True)[1]] = True  # one link of each row and column joins most of a group
            a, b = place[len(self.exact) + at + a], here[maybe[b]]
            unite(root, a[new], b[new])
            new = root[a] != root[b]
            unite(root, a[new], b[new])
        other = np.flatnonzero(root != np.arange(len(root)))
        return counts, names[other], names[root[other]]


def file_vectors(vectors: DataFrame, quantiser: Quantiser, least: float) -> DataFrame:
    """Each usable vector of ``vectors`` (node, vec_id, embedding) with its list and the further lists it is compared with.

    ``alone`` tells whether it is farther than half the linking distance from the list's centre.
    """
    width, centres = quantiser.centres.shape[1], quantiser.centres.astype(np.float64)
    half = 1 - (2 - 2 * least) / 8 + ROUNDING  # cosine with the centre at half the linking distance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, rows = read_vectors(batch.column("embedding"), width)
            if not len(good):
                continue
            score = rows @ centres.T
            own = score.argmax(1)
            best = score[np.arange(len(own)), own]
            visits = (score >= best[:, None] - SLACK) & (np.arange(len(centres)) > own[:, None])
            others = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(visits.sum(1))]), pa.int32()), pa.array(np.nonzero(visits)[1], pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(pa.array(good)), pa.array(own, pa.int32()), others, pa.array(best < half),
                 pa.array([r.tobytes() for r in rows], pa.binary())], names=["node", "list", "visits", "alone", "vector"])

    return stage(vectors.select("node", "embedding").mapInArrow(run, "node long, list int, visits array<int>, alone boolean, vector binary"), "vector-lists")


def read_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the vectors that have ``width`` finite components, not all zero, and these scaled to length 1."""
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    good = np.flatnonzero(sizes == width)
    rows = pc.list_flatten(column.take(pa.array(good))).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    largest = np.abs(rows).max(1) if width else np.zeros(len(rows))
    fine = np.isfinite(largest) & (largest > 0)
    return good[fine], units(rows[fine] / largest[fine, None]) if fine.any() else rows[:0]


def link_vectors(filed: DataFrame, quantiser: Quantiser, least: float, block_rows: int) -> DataFrame:
    """Links that comparisons find: (kind 0) ``b`` links more of node ``a``, (kind 1) connected groups ``a`` and ``b``.

    A group is a vector's node or, near a centre, the first node there.
    """
    width = quantiser.centres.shape[1]
    known = filed.sparkSession.sparkContext.broadcast(quantiser)  # bounded by the number of lists
    lists = filed.groupBy("list").agg(F.count("*").alias("n"), F.min(F.when(~F.col("alone"), F.col("node"))).alias("first"))
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    lists = stage(lists.select("list", "first", blocks.alias("blocks")), "list-sizes")
    rows = filed.join(F.broadcast(lists), "list")  # one row per list
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("group", F.when(F.col("alone"), F.col("node")).otherwise(F.col("first")))
    columns = ["node", "group", "alone", "list", "block", "vector"]
    at_home = rows.select(*columns, F.col("list").alias("at_list"), F.explode(F.when(
        F.col("alone"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))).alias("at_block"))
    away = rows.select(*columns, F.explode("visits").alias("at_list"))
    sizes = lists.select(F.col("list").alias("at_list"), F.col("blocks").alias("there"))
    away = away.join(F.broadcast(sizes), "at_list").select(*columns, "at_list", F.explode(F.sequence(F.lit(0), F.col("there") - 1)).alias("at_block"))
    dealt = at_home.union(away).withColumn("guest", (F.col("list") != F.col("at_list")) | (F.col("block") != F.col("at_block")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, key = [], None, None

        def answer(kind: int, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(a), kind, np.int32)), pa.array(a), pa.array(b.astype(np.int64))], names=["kind", "a", "b"])

        def compare(rows: dict[str, np.ndarray], own: bool) -> Iterator[pa.RecordBatch]:
            counts, left, right = block.compare(rows, own)
            yield answer(0, rows["node"][counts > 0], counts[counts > 0])
            yield answer(1, left, right)

        def opened() -> Iterator[pa.RecordBatch]:
            nonlocal block, held
            if held:
                rows = {c: np.concatenate([h[c] for h in held]) for c in held[0]}
                held, block = [], Block(*key, known.value, least, rows)
                yield from compare({c: v[rows["alone"]] for c, v in rows.items()}, True)

        def closed() -> Iterator[pa.RecordBatch]:
            nonlocal block
            yield from opened()
            if block:
                yield answer(0, block.rows["node"][block.counts > 0], block.counts[block.counts > 0])
            block = None

        for batch in batches:
            place, number, guest = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("at_list", "at_block", "guest"))
            rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in columns[:-1]}
            rows["vector"] = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.float64).reshape(-1, width)
            changes = np.flatnonzero((np.diff(place) != 0) | (np.diff(number) != 0) | (np.diff(guest.astype(int)) != 0)) + 1
            for i, j in zip([0, *changes.tolist()], [*changes.tolist(), len(place)]):
                if i == j:
                    continue
                if key != (place[i], number[i]):
                    yield from closed()
                    key = place[i], number[i]
                part = {c: v[i:j] for c, v in rows.items()}
                if not guest[i]:
                    held.append(part)
                    continue
                yield from opened()
                if block:
                    yield from compare(part, False)
        yield from closed()

    order = dealt.repartition("at_list", "at_block").sortWithinPartitions("at_list", "at_block", "guest")
    return order.mapInArrow(run, "kind int, a long, b long")


def group_similar(vectors: DataFrame, least: float = 0.95, sample: int = SAMPLE, list_rows: int = LIST_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): n_links, component_id and kept.

    Two vectors are linked if their cosine is at least ``least``. ``component_id`` is
    the smallest vec_id reachable by links. Vectors that are null or all zero, that hold
    null or non-finite components, or whose length is not the commonest one link with
    nothing and form components of their own. Repeated rows count each for itself. An
    empty table gives no rows. Centres and code words are fitted on at most ``sample`` vectors.
    """
    rows = stage(vectors.select(F.monotonically_increasing_id().alias("node"), F.col("vec_id").cast("long").alias("vec_id"), "embedding"), "numbered-vectors")
    usable = rows.filter(F.size("embedding") > 0)
    width = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    plain = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if width is None:
        return plain
    usable = usable.filter((F.size("embedding") == width["width"]))
    chosen = usable.sample(min(1.0, 1.1 * sample / width["count"]), seed=3).select("embedding").limit(sample).toArrow().column("embedding")
    known = read_vectors(chosen.combine_chunks() if chosen.num_chunks != 1 else chosen.chunk(0), width["width"])[1]
    if not len(known):
        return plain
    quantiser = Quantiser.fit(known, min(MOST_LISTS, len(known) // 8 + 1, width["count"] // list_rows + 1), least)
    filed = file_vectors(rows, quantiser, least)
    found = stage(link_vectors(filed, quantiser, least, block_rows), "vector-links")
    near = filed.filter("not alone").groupBy("list").agg(F.count("*").alias("near"), F.min("node").alias("first"))
    known_links = filed.join(F.broadcast(near), "list").filter("not alone").select("node", F.col("first").alias("label"), (F.col("near") - 1).alias("n"))
    counted = found.filter("kind = 0").select(F.col("a").alias("node"), F.col("b").alias("n")).union(known_links.select("node", "n"))
    counts = counted.groupBy("node").agg(F.sum("n").alias("n_links"))
    groups = filed.select("node").join(known_links.select("node", "label"), "node", "left").select("node", F.coalesce("label", "node").alias("group"))
    labels = connected(found.filter("kind = 1").select("a", "b"))
    whole = rows.select("node", "vec_id").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    whole = whole.join(labels.select(F.col("node").alias("group"), "label"), "group", "left").withColumn("label", F.coalesce("label", "group"))
    whole = stage(whole.join(counts, "node", "left").select("vec_id", "label", F.coalesce("n_links", F.lit(0)).alias("n_links")), "vector-groups")
    best = whole.groupBy("label").agg(F.min("vec_id").alias("component_id"))
    return whole.join(best, "label").select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
