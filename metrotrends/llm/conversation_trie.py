"""The trie of all conversations: which share their first turns, and what sharing them saves.

A conversation is a path of turns. Paths are range-partitioned, so that all
conversations below a node are neighbours, in one partition or in several in a
row. Only nodes on the splitters' own paths, the skeleton, can reach into more
than one partition. Their number is bounded by partitions times path length.
Every other node is finished by the partition that holds it, in one sorted pass;
skeleton nodes leave partial sums, which are then reduced.
"""

from __future__ import annotations

import hashlib
from base64 import b64decode
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrotrends.llm.common import stage

HEAD = 8
TURN = 28  # characters of a turn in a path: 16 bytes of its digest and 5 of its size, in base 64
SHARD_ROWS = 100_000
WAITING = 50_000
CHUNK = 100_000
NODE = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
# kind 0: a finished node; 1: one that lacks its parent's conv_id; 2: a part of a skeleton node;
# 3: a piece of the member list of one; 4: the conv_id of a node that others of kind 1 wait for.
SHARD_DDL = ("kind int, tree long, place long, up_tree long, up_place long, shard long, piece long, conv_id long, depth long, parent_conv_id long, "
             "n_convs long, n_children long, n_leaves long, saved_tokens long, size long, ends string")
NAMES = [part.split()[0] for part in SHARD_DDL.split(", ")]


def turn_code(role: Column, text: Column) -> Column:
    """A turn as 28 characters that tell it from others and hold its text's size in UTF-8 bytes."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    return F.base64(F.unhex(F.concat(F.left(digest, F.lit(32)), F.lpad(F.hex(F.octet_length(text)), 10, "0"))))


def turn_size(code: str) -> int:
    """The text size that a turn's code holds."""
    return int.from_bytes(b64decode(code)[16:], "big")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its own turns in order, as an array of codes.

    Turns of equal number are ordered by role and code, and count each for itself.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        turn_code(F.col("role"), F.col("text")).alias("code")).filter("conv_id is not null")
    listed = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("known"), "turn", "role", "code")))
    return rows.groupBy("conv_id").agg(F.transform(listed, lambda t: t["code"]).alias("own"))


def rebuilt_paths(turns: DataFrame, family: int = 5) -> DataFrame:
    """Conversations that continue another one: ``conv_id`` and ``path``.

    The first h turns come from the conversation whose number is the next
    multiple of ``family`` below, the rest are the conversation's own after its
    first h, where h is the CRC-32 of its number modulo nine.
    """
    own = stage(conversation_paths(turns), "conversation-turns")
    first = own.filter(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("base"), F.slice("own", 1, HEAD).alias("head"))
    shared = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (HEAD + 1)).cast("int")
    whole = own.withColumn("base", F.col("conv_id") - F.col("conv_id") % family).join(first, "base", "left").withColumn("h", shared)
    rest = F.slice("own", F.col("h") + 1, F.greatest(F.size("own"), F.lit(1)))
    head = F.slice(F.coalesce("head", F.array().cast("array<string>")), F.lit(1), F.col("h"))
    return whole.select("conv_id", F.array_join(F.concat(head, rest), "").alias("path"))


def shared_turns(a: str, b: str) -> int:
    """How many turns two paths have in common from the start."""
    most = min(len(a), len(b)) // TURN
    if a[:most * TURN] == b[:most * TURN]:
        return most
    low, high = 0, most - 1
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[:mid * TURN] == b[:mid * TURN] else (low, mid - 1)
    return low


class Skeleton:
    """The trie of the splitters' paths. A node is named by the first splitter through it and its depth."""

    def __init__(self, splitters: list[tuple[str, int]]) -> None:
        self.splitters = splitters
        self.joint = [0] + [shared_turns(a[0], b[0]) for a, b in zip(splitters, splitters[1:])]

    def shard(self, path: str, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def around(self, path: str, shard: int) -> tuple[int, int]:
        """The depth down to which a path of ``shard`` lies on the skeleton (-1: nowhere), and a splitter it shares that with."""
        near = [(shared_turns(path, self.splitters[s][0]), s) for s in (shard - 1, shard) if 0 <= s < len(self.splitters)]
        return max(near, default=(-1, 0))

    def name(self, splitter: int, depth: int) -> tuple[int, int]:
        while splitter and self.joint[splitter] >= depth:
            splitter -= 1
        return splitter, depth


@dataclass
class Node:
    """An open node of the sorted pass; ``name`` is set for skeleton nodes and those that children wait for."""

    depth: int
    size: int
    name: tuple[int, int] | None
    on_skeleton: bool
    conv_id: int = 2**63 - 1
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str = hashlib.sha256().hexdigest()
    waiting: list = field(default_factory=list)


class ShardPass:
    """Finishes the nodes of one shard from its paths in order."""

    def __init__(self, shard: int, skeleton: Skeleton) -> None:
        self.shard, self.skeleton = shard, skeleton
        self.open: list[Node] = []
        self.path = ""
        self.rows: list[tuple] = []
        self.held = self.named = self.pieces = 0
        self.hasher, self.members = None, []

    def add(self, path: str, conv_id: int) -> None:
        """The next conversation."""
        if not self.open or path != self.path:
            self.finish_members()
            keep = shared_turns(path, self.path) + 1 if self.open else 0
            while len(self.open) > keep:
                self.close()
            spine, splitter = self.skeleton.around(path, self.shard)
            for depth in range(keep, len(path) // TURN + 1):
                name = self.skeleton.name(splitter, depth) if depth <= spine else None
                self.open.append(Node(depth, turn_size(path[(depth - 1) * TURN:depth * TURN]) if depth else 0, name, name is not None))
            self.path = path
        top = self.open[-1]
        top.n_convs += 1
        top.conv_id = min(top.conv_id, conv_id)
        self.members.append(str(conv_id))
        if len(self.members) >= CHUNK:
            self.flush_members()

    def flush_members(self) -> None:
        """Hash the listed members of the deepest open node, or set them aside if other shards can have more."""
        top, text = self.open[-1], ",".join(self.members)
        if top.on_skeleton:
            self.row(3, top, piece=self.pieces, ends=text)
            self.pieces += 1
        else:
            if self.hasher:
                self.hasher.update(b",")
            else:
                self.hasher = hashlib.sha256()
            self.hasher.update(text.encode())
        self.members = []

    def finish_members(self) -> None:
        if self.members:
            self.flush_members()
        if self.hasher:
            self.open[-1].ends = self.hasher.hexdigest()
            self.hasher = None

    def row(self, kind: int, node: Node, up: tuple[int, int] = (0, 0), parent: int | None = None, piece: int = 0, ends: str | None = None) -> None:
        name = node.name or (0, 0)
        self.rows.append((kind, *name, *up, self.shard, piece, node.conv_id, node.depth, parent, node.n_convs, node.n_children,
                          node.n_leaves, node.saved, node.size, node.ends if ends is None else ends))

    def close(self) -> None:
        node = self.open.pop()
        parent = self.open[-1] if self.open else None
        if parent:
            parent.n_convs += node.n_convs
            parent.conv_id = min(parent.conv_id, node.conv_id)
        if node.on_skeleton:
            self.row(2, node, parent.name if parent else (-1, 0))
        else:
            node.saved += (node.n_convs - 1) * node.size
            node.n_leaves = node.n_leaves or 1
            if parent:
                parent.n_children += 1
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved
                if parent.on_skeleton:
                    self.row(1, node, parent.name)
                else:
                    parent.waiting.append(node)
                    self.held += 1
            else:
                self.row(0, node)
            if node.name:
                self.row(4, node)
        for child in node.waiting:
            self.row(0, child, parent=node.conv_id)
        self.held -= len(node.waiting)
        if self.held > WAITING:
            self.send_waiting()

    def send_waiting(self) -> None:
        """Let the finished children of open nodes go; they get their parent's conv_id by a join."""
        for node in self.open:
            if node.waiting and not node.name:
                self.named += 1
                node.name = (-2 - self.shard, self.named)
            for child in node.waiting:
                self.row(1, child, node.name)
            node.waiting = []
        self.held = 0

    def end(self) -> None:
        self.finish_members()
        while self.open:
            self.close()


def shard_nodes(paths: DataFrame, splitters: list[tuple[str, int]]) -> DataFrame:
    """What each shard finds: finished nodes and parts of skeleton nodes."""
    known = paths.sparkSession.sparkContext.broadcast(splitters)  # one path per shard

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skeleton = Skeleton(known.value)
        for batch in batches:
            shard = [skeleton.shard(p, c) for p, c in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int32())], names=[*batch.schema.names, "shard"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skeleton, state = Skeleton(known.value), None

        def found() -> pa.RecordBatch:
            columns, state.rows = list(zip(*state.rows)), []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=NAMES)

        types = [{"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[part.split()[1]] for part in SHARD_DDL.split(", ")]
        for batch in batches:
            for shard, path, conv_id in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "conv_id"))):
                if state is None or state.shard != shard:
                    if state:
                        state.end()
                        yield found()
                    state = ShardPass(shard, skeleton)
                state.add(path, conv_id)
                if len(state.rows) >= 20_000:
                    yield found()
        if state:
            state.end()
            yield found()

    dealt = paths.select("conv_id", "path").mapInArrow(deal, "conv_id long, path string, shard int")
    placed = dealt.repartitionById(len(splitters) + 1, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
    return stage(placed.mapInArrow(walk, SHARD_DDL), "trie-shards")


def find_splitters(paths: DataFrame, shard_rows: int) -> list[tuple[str, int]]:
    """Conversations that cut the sorted paths into shards of about ``shard_rows``, from a sample."""
    rows = paths.count()
    shards = -(-rows // shard_rows)
    if shards < 2:
        return []
    sample = paths.sample(min(1.0, 100 * shards / rows), seed=11).repartitionByRange(shards, "path", "conv_id")
    firsts = sample.withColumn("shard", F.spark_partition_id()).groupBy("shard").agg(F.min(F.struct("path", "conv_id")).alias("first"))
    return sorted((r.first.path, r.first.conv_id) for r in firsts.select("first").collect())[1:]


def whole_skeleton(parts: DataFrame) -> DataFrame:
    """Skeleton nodes from their parts. The tree sums run in one task over at most (shards x path length) rows."""
    merged = parts.groupBy("tree", "place").agg(
        F.first("up_tree").alias("up_tree"), F.first("up_place").alias("up_place"), F.first("depth").alias("depth"), F.first("size").alias("size"),
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))

    def roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in b.to_pylist()]
        nodes = {(r["tree"], r["place"]): r for r in rows}
        for row in sorted(rows, key=lambda r: -r["depth"]):
            row["saved_tokens"] += (row["n_convs"] - 1) * row["size"]
            row["n_leaves"] = row["n_leaves"] or 1
            above = nodes.get((row["up_tree"], row["up_place"]))
            row["parent_conv_id"] = above["conv_id"] if above else None
            if above:
                above["n_children"] += 1
                above["n_leaves"] += row["n_leaves"]
                above["saved_tokens"] += row["saved_tokens"]
        if rows:
            names = ["tree", "place", "parent_conv_id", *NODE]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in names], names=names)

    return merged.repartition(1).mapInArrow(roll_up, "tree long, place long, parent_conv_id long, " + ", ".join(f"{c} long" for c in NODE))


def member_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of each skeleton node's member list, read piece by piece in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hasher = None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([hasher.hexdigest()])], names=["tree", "place", "digest"])
        for batch in batches:
            for tree, place, text in zip(*(batch.column(c).to_pylist() for c in ("tree", "place", "ends"))):
                if key != (tree, place):
                    if key:
                        yield done()
                    key, hasher = (tree, place), hashlib.sha256(text.encode())
                else:
                    hasher.update(b"," + text.encode())
        if key:
            yield done()

    order = pieces.repartition("tree", "place").sortWithinPartitions("tree", "place", "shard", "piece").select("tree", "place", "ends")
    return order.mapInArrow(run, "tree long, place long, digest string")


def build_trie(paths: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per node of the trie of ``paths`` (conv_id, path).

    Members of a node are the conversations that start with its turns; ``conv_id``
    is the smallest. ``n_leaves`` and ``saved_tokens`` sum over the subtree, the
    latter what the node's last text would cost again in every further member.
    ``ends_sha256`` covers the members that end there. An empty table gives no rows.
    """
    paths = stage(paths, "conversation-paths")
    found = shard_nodes(paths, find_splitters(paths, shard_rows))
    skeleton = stage(whole_skeleton(found.filter("kind = 2")).join(member_digests(found.filter("kind = 3")), ["tree", "place"], "left"), "trie-skeleton")
    columns = ["conv_id", "depth", "parent_conv_id", *NODE[2:]]
    done = found.filter("kind = 0").select(*columns, F.col("ends").alias("ends_sha256"))
    spine = skeleton.select(*columns, F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
    parents = skeleton.select("tree", "place", "conv_id").union(found.filter("kind = 4").select("tree", "place", "conv_id"))
    parents = parents.select(F.col("tree").alias("up_tree"), F.col("place").alias("up_place"), F.col("conv_id").alias("above"))
    orphans = found.filter("kind = 1").drop("parent_conv_id").join(parents, ["up_tree", "up_place"])
    rest = orphans.withColumnRenamed("above", "parent_conv_id").select(*columns, F.col("ends").alias("ends_sha256"))
    return done.union(rest).union(spine)
