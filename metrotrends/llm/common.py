"""Helpers that the corpus operators share: staged tables, word hashes, labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrotrends.session import scratch_path

# ASCII white space: what separates words in every operator of this package.
BLANKS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def stage(df: DataFrame, name: str, most_rows: int | None = None) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage, fixes row ids that depend on the order of evaluation,
    and gives the optimizer the table's real size. A lost executor costs only
    a reread. Rows of several megabytes need ``most_rows``, the rows of a Parquet
    row group: writers and readers hold a group at a time, by default of 100 rows at least.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    (writer.option("parquet.block.row.count.limit", most_rows) if most_rows else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def annotate(docs: DataFrame, name: str, schema: T.StructType | str,
             score: Callable[[list[str]], dict[str, list | np.ndarray]], keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with one more struct column that ``score`` computes from the texts.

    The new column comes last; where ``name`` is taken, it gets underscores. Rows stay where they are, other columns pass through Arrow untouched, and
    a null text reaches ``score`` as the empty text. ``score`` gets about
    2 MB of text at a time, or one longer text.
    """
    keep = docs.columns if keep is None else keep
    name = free_name(docs.select(*keep), name)
    kind = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = pa.struct([(f.name, _arrow_type(f.dataType)) for f in kind.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            found = score([t or "" for t in part.column("text").to_pylist()])
            values = pa.StructArray.from_arrays([pa.array(found[f.name], type=f.type) for f in arrow], fields=list(arrow))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), values], names=[*keep, name])

    needed = docs if "text" in keep else docs.select(*keep, "text")
    return needed.mapInArrow(run, T.StructType([*(docs.schema[c] for c in keep), T.StructField(name, kind)]))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each stay below ``size`` bytes, or are one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        start = 0
        while start < batch.num_rows:
            upto = np.searchsorted(np.cumsum(sizes[start:start + rows], dtype=np.int64), size, side="right")
            yield batch.slice(start, max(1, int(upto)))
            start += max(1, int(upto))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    plain = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.DoubleType(): pa.float64(),
             T.BooleanType(): pa.bool_(), T.StringType(): pa.string(), T.BinaryType(): pa.binary()}
    return plain[kind] if kind in plain else pa.list_(_arrow_type(kind.elementType))


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered up to a fixed number of words."""

    LIMIT = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` neighbouring word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[k:k + n]
        out ^= out >> np.uint64(29)
    return out


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column | None = None,
                   per_class: int = 1500, most_bytes: int = 200_000) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, labels (0 or 1) and weights of at most ``per_class`` documents of each label, for fitting a model.

    ``learn`` (over ``doc_id``) says which labels may be learned from. The
    sample is the first rows in order of a hash of the id, so reruns agree and
    every part of the corpus is as likely to be in it. Of rows that repeat an id one
    counts, and texts of more than ``most_bytes`` are not learned from. The weights give both
    classes the share that they have among all labels.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (F.lit(True) if learn is None else learn))
    known = known.select("doc_id", F.col(label).cast("int").alias("label")).groupBy("doc_id").agg(F.max("label").alias("label"))
    totals = dict(known.groupBy("label").count().collect())
    chosen = [known.filter(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for v in (0, 1)]
    picked = chosen[0].union(chosen[1])  # at most 2 * per_class ids: small enough to broadcast
    texts = docs.filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= most_bytes).select("doc_id", "text")
    rows = texts.join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    y = np.array([r.label for r in rows], np.float64)
    share = np.array([totals.get(v, 0) / max(1, (y == v).sum()) for v in (0, 1)])
    weights = share[y.astype(int)] if len(y) else y
    return [r.text or "" for r in rows], y, weights / weights.mean() if len(y) else weights


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def aligned(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Batches sorted by ``key`` joined to tables of about ``rows`` rows, never parting equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def unite(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Unite the sets of each pair; ``root`` holds every member's smallest fellow, before and after."""
    if not len(left):
        return
    for a, b in zip(left.tolist(), right.tolist()):
        while root[a] != a:
            a = root[a]
        while root[b] != b:
            b = root[b]
        root[max(a, b)] = min(a, b)
    while (root[root] != root).any():
        root[:] = root[root]


def fewer_links(links: DataFrame) -> DataFrame:
    """About one link a node that connects the same nodes as ``links`` (a long, b long).

    Every ``a`` keeps the link to its smallest neighbour and hands its others over to
    that one. Each node may stand in any number of links as ``b``, but only in few as ``a``.
    """
    for _ in range(2):
        near = links.filter("a <> b").groupBy("a").agg(F.collect_set("b").alias("near"))
        together = near.select(F.array_append("near", F.col("a")).alias("together"))
        links = together.select(F.explode("together").alias("a"), F.array_min("together").alias("b"))
    return links.filter("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest node reachable (``label``) from every ``node`` of ``links`` (a long, b long; few links for each a).

    Each round takes the smallest label among the neighbours and then the
    label of that label, until nothing changes. Labels are staged per round.
    """
    few = stage(fewer_links(links), "links")
    both = stage(few.union(few.select("b", "a")).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("next"))
        root = labels.select(F.col("node").alias("next"), F.col("label").alias("root"))
        moved = stage(step.join(root, "next", "left").select("node", "old", F.least("next", "root").alias("label")), "labels")
        labels = moved.drop("old")
        if not moved.filter("old <> label").limit(1).count():
            return labels
