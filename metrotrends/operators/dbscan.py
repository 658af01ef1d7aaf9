"""Density clustering (DBSCAN) of embeddings within groups, and eps-neighbour pairs.

Semantics: two points of a group with different ids are neighbours when the
Euclidean distance of their vectors, in double precision, is at most ``eps``.
A point with at least ``min_neighbors`` neighbours is core (with
``count_self`` the point counts itself, as scikit-learn does). Cores linked
through chains of neighbouring cores form a cluster whose id is its lowest
core id; a non-core point with a core neighbour is a border point of the
lowest neighbouring cluster; the rest is noise and yields no row.

Physical plan. Each group's size is counted first (a partial aggregate).

* Groups of at most ``local_group_max`` points are clustered inside one
  pandas call, many groups packed into one call so that per-call overhead is
  paid per pack, not per group.
* Larger groups are split into blocks of about ``block_rows`` points around
  dense spots. Every point is sent to the block pairs in which it may have
  neighbours, and each block pair
  (at most ~2 x block_rows points) computes its distance matrix with NumPy and
  emits only the pairs within ``eps``. Core flags come from a degree count,
  clusters from iterative min-label propagation over core-core edges (with
  lineage cut by checkpoints), borders from a min over core neighbours.

No task ever holds more than a bounded number of points, whatever the skew.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrotrends.config import DEFAULT, Params
from metrotrends.functions.vectors import euclidean
from metrotrends.session import materialize

# Distances this close to eps are recomputed from coordinate differences.
_BOUNDARY_TOL = 1e-9


def _stack(values) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in values]) if len(values) else np.zeros((0, 0))


def _close_pairs(xa: np.ndarray, xb: np.ndarray, eps: float, same: bool):
    """Index pairs (i, j) with |xa[i] - xb[j]| <= eps and their exact distances.

    A Gram-matrix pass finds candidates; pairs near the threshold are decided
    and all emitted distances are computed from coordinate differences.
    """
    if len(xa) == 0 or len(xb) == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    sa = np.einsum("ij,ij->i", xa, xa)
    sb = np.einsum("ij,ij->i", xb, xb)
    d2 = sa[:, None] + sb[None, :] - 2.0 * (xa @ xb.T)
    cand = d2 <= eps * eps + 1e-6
    if same:
        cand = np.triu(cand, k=1)
    ii, jj = np.nonzero(cand)
    diff = xa[ii] - xb[jj]
    dist = np.sqrt(np.einsum("ij,ij->i", diff, diff))
    keep = dist <= eps
    return ii[keep], jj[keep], dist[keep]


def reached_from(start: np.ndarray, x: np.ndarray, eps: float) -> np.ndarray:
    """Ascending indices of ``start`` and of all points that it reaches in steps of at most ``eps``."""
    size = np.einsum("ij,ij->i", x, x)
    seen = np.zeros(len(x), dtype=bool)
    seen[start] = True
    while len(start):
        rest = np.nonzero(~seen)[0]
        d2 = size[start][:, None] + size[rest][None, :] - 2.0 * (x[start] @ x[rest].T)
        start = rest[(d2 <= eps * eps + 1e-6).any(axis=0)]
        seen[start] = True
    return np.nonzero(seen)[0]


def _min_label_components(n: int, ei: np.ndarray, ej: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Propagate the minimum label along undirected edges until stable."""
    lab = labels.copy()
    if len(ei) == 0:
        return lab
    while True:
        old = lab.copy()
        np.minimum.at(lab, ei, lab[ej])
        np.minimum.at(lab, ej, lab[ei])
        if np.array_equal(old, lab):
            return lab


def cluster_arrays(ids: np.ndarray, x: np.ndarray, eps: float, min_neighbors: int, count_self: bool = False):
    """DBSCAN of one group held in memory. Returns (row index, cluster id, is_core) of members."""
    n = len(ids)
    ii, jj, _ = _close_pairs(x, x, eps, same=True)
    deg = np.bincount(ii, minlength=n) + np.bincount(jj, minlength=n)
    if count_self:
        deg = deg + 1
    core = deg >= min_neighbors
    if not core.any():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
    big = np.iinfo(np.int64).max
    cc = core[ii] & core[jj]
    lab = np.where(core, ids, big).astype(np.int64)
    lab = _min_label_components(n, ii[cc], jj[cc], lab)
    # Border points: lowest cluster among core neighbours.
    border_lab = np.full(n, big, dtype=np.int64)
    a = core[ii] & ~core[jj]
    np.minimum.at(border_lab, jj[a], lab[ii[a]])
    b = core[jj] & ~core[ii]
    np.minimum.at(border_lab, ii[b], lab[jj[b]])
    final = np.where(core, lab, border_lab)
    member = final != big
    idx = np.nonzero(member)[0]
    return idx, final[idx], core[idx]


def _schema_of(df: DataFrame, cols: list[str]) -> list[T.StructField]:
    return [df.schema[c] for c in cols]


def group_sizes(points: DataFrame, keys: list[str]) -> DataFrame:
    return points.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def _pack_count(total_rows: int, pack_rows: int, parallelism: int = 1) -> int:
    """Packs of about ``pack_rows`` rows, and at least one per available core."""
    return max(1, parallelism, math.ceil(total_rows / max(1, pack_rows)))


def _parallelism(df: DataFrame) -> int:
    return int(df.sparkSession.sparkContext.defaultParallelism)


def _local_clusters(points: DataFrame, keys: list[str], n_packs: int, eps: float, min_neighbors: int,
                    count_self: bool) -> DataFrame:
    key_fields = _schema_of(points, keys)
    out_schema = T.StructType(key_fields + [
        T.StructField("id", T.LongType()), T.StructField("cluster_id", T.LongType()),
        T.StructField("is_core", T.BooleanType()),
    ])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, g in pdf.groupby(keys, dropna=False, sort=False):
            ids = g["id"].to_numpy(dtype=np.int64)
            idx, lab, core = cluster_arrays(ids, _stack(g["embedding"].to_numpy()), eps, min_neighbors, count_self)
            if len(idx):
                sub = g.iloc[idx][keys].copy()
                sub["id"] = ids[idx]
                sub["cluster_id"] = lab
                sub["is_core"] = core
                parts.append(sub)
        if not parts:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in out_schema.fields})
        return pd.concat(parts, ignore_index=True)

    packed = points.withColumn("_pack", F.pmod(F.xxhash64(*keys), F.lit(n_packs)))
    return packed.groupBy("_pack").applyInPandas(run, out_schema)


# Centres kept per group, points looked at to find them, and a cell's radius as a share of eps.
CENTRES, CENTRE_SAMPLE, CELL_RADIUS = 32, 1024, 0.65


def _centres(points: DataFrame, sizes: DataFrame, keys: list[str], eps: float, block_rows: int) -> DataFrame:
    """(keys, _centres): the middles of dense spots that fill half a block or more, judged on a sample of each group."""
    order = Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id")
    sample = points.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= CENTRE_SAMPLE).join(sizes, keys)
    schema = T.StructType(_schema_of(points, keys) + [T.StructField("_centres", T.ArrayType(T.ArrayType(T.DoubleType())))])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = _stack(pdf["embedding"].to_numpy())
        ii, jj, _ = _close_pairs(x, x, eps, same=True)
        close = np.eye(len(x), dtype=bool)
        close[ii, jj] = close[jj, ii] = True
        free, centres = np.ones(len(x), dtype=bool), []
        least = max(2, len(x) * block_rows / 2 / pdf["_n"].iloc[0])
        while len(centres) < CENTRES:
            near = (close & free).sum(axis=1) * free
            densest = int(near.argmax())
            if near[densest] < least:
                break
            centres.append(x[close[densest] & free].mean(axis=0).tolist())
            free &= ~close[densest]
        out = pdf[keys].iloc[:1].copy()
        out["_centres"] = [centres]
        return out

    return sample.groupBy(*keys).applyInPandas(run, schema)


# Blocks that travel together when large groups are clustered, so that a point is copied to fewer places.
SPAN = 8


def _with_blocks(points: DataFrame, sizes: DataFrame, keys: list[str], eps: float, params: Params, span: int = 1) -> DataFrame:
    """Adds ``_blk``, this point's block, and ``_partners``, the blocks of its group that may hold neighbours.

    A group of more than ``local_group_max`` points is first cut into cells: balls
    around its dense spots, and the rest. By the triangle inequality a point has no
    neighbour in a ball whose centre is farther away than the radius plus ``eps``, so
    it isn't sent there. Cells are then split into hash blocks of ``span * block_rows`` points.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(span * params.block_rows))).cast("int")
    small = points.join(sizes.filter(F.col("_n") <= params.local_group_max), keys).withColumn("_b", blocks).select(
        *points.columns, F.pmod(F.xxhash64("id"), F.col("_b")).cast("int").alias("_blk"), F.sequence(F.lit(0), F.col("_b") - 1).alias("_partners"))
    large = sizes.filter(F.col("_n") > params.local_group_max)
    if large.isEmpty():
        return small
    big = points.join(large.select(*keys), keys, "left_semi")
    radius, reach = CELL_RADIUS * eps, (1 + CELL_RADIUS) * eps + 1e-6
    far = F.transform("_centres", lambda c: euclidean(F.col("embedding").cast("array<double>"), c))
    # Cell 0 is the rest, which every point meets; cell k is the ball around centre k.
    nearest = F.array_position("_far", F.array_min("_far")).cast("int")
    cells = big.join(_centres(big, large, keys, eps, params.block_rows), keys).withColumn("_far", far).select(
        *points.columns, F.when(F.array_min("_far") <= radius, nearest).otherwise(0).alias("_cell"),
        F.concat(F.array(F.lit(0)), F.filter(F.transform("_far", lambda d, k: F.when(d <= reach, k + 1)), lambda k: k.isNotNull())).alias(
            "_reach")).transform(materialize)
    counts = cells.groupBy(*keys, "_cell").agg(F.count(F.lit(1)).alias("_n")).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_cell", blocks))).alias("_split"))
    number = lambda cell, part: (cell * (1 << 20) + part).cast("int")
    parts = lambda cell: F.transform(F.sequence(F.lit(0), F.col("_split")[cell] - 1), lambda part: number(cell, part))
    there = F.filter("_reach", lambda cell: F.map_contains_key("_split", cell))
    return small.unionByName(cells.join(counts, keys).select(
        *points.columns, number(F.col("_cell"), F.pmod(F.xxhash64("id"), F.col("_split")[F.col("_cell")])).alias("_blk"),
        F.flatten(F.transform(there, parts)).alias("_partners")))


def _pairs_from_blocks(blocked: DataFrame, keys: list[str], n_packs: int, eps: float) -> DataFrame:
    """Emits (keys, id_a, id_b, distance), id_a < id_b, for close pairs from block pairs."""
    units = _units(blocked, keys, ["id", "embedding"])
    key_fields = _schema_of(blocked, keys)
    out_schema = T.StructType(key_fields + [
        T.StructField("id_a", T.LongType()), T.StructField("id_b", T.LongType()),
        T.StructField("distance", T.DoubleType()),
    ])
    ucols = keys + ["_lo", "_hi"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, g in pdf.groupby(ucols, dropna=False, sort=False):
            lo, hi = int(g["_lo"].iloc[0]), int(g["_hi"].iloc[0])
            if lo == hi:
                ga = gb = g
            else:
                ga, gb = g[g["_blk"] == lo], g[g["_blk"] == hi]
            if not (len(ga) and len(gb)):
                continue
            ida, idb = ga["id"].to_numpy(dtype=np.int64), gb["id"].to_numpy(dtype=np.int64)
            ii, jj, dist = _close_pairs(_stack(ga["embedding"].to_numpy()), _stack(gb["embedding"].to_numpy()),
                                        eps, same=(lo == hi))
            if len(ii) == 0:
                continue
            a, b = ida[ii], idb[jj]
            sub = ga.iloc[ii][keys].reset_index(drop=True)
            sub["id_a"] = np.minimum(a, b)
            sub["id_b"] = np.maximum(a, b)
            sub["distance"] = dist
            parts.append(sub)
        if not parts:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in out_schema.fields})
        return pd.concat(parts, ignore_index=True)

    packed = units.withColumn("_pack", F.pmod(F.xxhash64(*ucols), F.lit(n_packs)))
    pairs = packed.groupBy("_pack").applyInPandas(run, out_schema)
    # Two different points never share an id, so a pair is found once, except
    # when one id appears twice in the input; distinct guards that case.
    return pairs.filter(F.col("id_a") != F.col("id_b"))


def neighbor_pairs(points: DataFrame, keys: list[str], eps: float = DEFAULT.eps,
                   params: Params = DEFAULT) -> DataFrame:
    """All pairs of one group at distance <= eps: (keys, id_a < id_b, distance).

    ``points`` holds ``id``, the key columns and ``embedding``; ids are unique.
    """
    pts = points.select(*keys, "id", "embedding")
    sizes = group_sizes(pts, keys)
    work = sizes.select(
        F.sum(F.col("_n") * F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(params.block_rows)))).alias("rows")
    ).first()["rows"] or 0
    blocked = _with_blocks(pts, sizes, keys, eps, params)
    return _pairs_from_blocks(blocked, keys, _pack_count(int(work), params.pack_rows, _parallelism(pts)), eps)


def connected_ids(links: DataFrame, core_ids: DataFrame) -> DataFrame:
    """Min-label connected components over undirected links (id_a, id_b); returns (id, label).

    Each round propagates the smallest label across links and then jumps
    every label to its own label's label, which shortens chains quickly, until
    no label changes.
    Labels are checkpointed every round to cut lineage.
    """
    labels = core_ids.select("id", F.col("id").alias("label"))
    und = links.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst")).unionByName(
        links.select(F.col("id_b").alias("src"), F.col("id_a").alias("dst"))).transform(materialize)
    while True:
        prop = und.join(labels, und.src == labels.id).select(F.col("dst").alias("id"), F.col("label"))
        step = labels.unionByName(prop).groupBy("id").agg(F.min("label").alias("label"))
        hop = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.id"), "left").select(
            F.col("a.id").alias("id"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias(
                "label"))
        new = hop.transform(materialize)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "id").filter(
            F.col("label") < F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def _units(blocked: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Every point once per block pair of its group: (keys, cols, _blk, _lo, _hi)."""
    partner = F.explode("_partners").alias("_c")
    u = blocked.select(*keys, *cols, "_blk", partner)
    return u.select(*keys, *cols, "_blk", F.least("_blk", "_c").alias("_lo"), F.greatest("_blk", "_c").alias("_hi"))


def _per_unit(units: DataFrame, keys: list[str], n_packs: int, fn, schema: T.StructType, rows: int) -> DataFrame:
    """What ``fn`` finds between the points of each block pair, taken at most ``rows`` by ``rows`` at a time."""
    ucols = keys + ["_lo", "_hi"]
    cut = lambda g: [g.iloc[k:k + rows] for k in range(0, len(g), rows)]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, g in pdf.groupby(ucols, dropna=False, sort=False):
            lo, hi = int(g["_lo"].iloc[0]), int(g["_hi"].iloc[0])
            ga, gb = (g, g) if lo == hi else (g[g["_blk"] == lo], g[g["_blk"] == hi])
            left, right = cut(ga), cut(gb)
            for i, a in enumerate(left):
                for j, b in enumerate(right):
                    out = fn(a, b, lo == hi and i == j) if lo != hi or i <= j else None
                    if out is not None and len(out):
                        parts.append(out)
        if not parts:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in schema.fields})
        return pd.concat(parts, ignore_index=True)

    packed = units.withColumn("_pack", F.pmod(F.xxhash64(*ucols), F.lit(n_packs)))
    return packed.groupBy("_pack").applyInPandas(run, schema)


def _distributed_clusters(points: DataFrame, sizes: DataFrame, keys: list[str], eps: float, min_neighbors: int,
                          count_self: bool, params: Params, work_rows: int) -> DataFrame:
    """DBSCAN of large groups without materialising their neighbour pairs.

    Pass 1: each block pair counts, per point, its neighbours in the pair;
    the sums are the degrees, and so the cores. Pass 2: each block pair links
    its cores into local components and emits one link per core to the
    lowest core of its local component (a spanning forest, at most one row
    per core), and for each non-core point the local components it touches.
    Global components of the forest are the clusters; a border point takes
    the lowest cluster among the components it touched.
    """
    n_packs = _pack_count(work_rows, params.pack_rows, _parallelism(points))
    blocked = _with_blocks(points, sizes, keys, eps, params, SPAN)
    key_fields = _schema_of(blocked, keys)

    deg_schema = T.StructType(key_fields + [T.StructField("id", T.LongType()), T.StructField("_d", T.LongType())])

    def degrees(ga, gb, same):
        ii, jj, _ = _close_pairs(_stack(ga["embedding"].to_numpy()), _stack(gb["embedding"].to_numpy()), eps, same)
        if same:
            d = np.bincount(ii, minlength=len(ga)) + np.bincount(jj, minlength=len(ga))
            ids, sub = ga["id"].to_numpy(dtype=np.int64), ga
        else:
            d = np.concatenate([np.bincount(ii, minlength=len(ga)), np.bincount(jj, minlength=len(gb))])
            ids = np.concatenate([ga["id"].to_numpy(dtype=np.int64), gb["id"].to_numpy(dtype=np.int64)])
            sub = pd.concat([ga, gb], ignore_index=True)
        keep = d > 0
        out = sub.loc[keep, keys].reset_index(drop=True) if keep.any() else None
        if out is None:
            return None
        out["id"] = ids[keep]
        out["_d"] = d[keep].astype(np.int64)
        return out

    units = _units(blocked, keys, ["id", "embedding"])
    deg = _per_unit(units, keys, n_packs, degrees, deg_schema, params.block_rows).groupBy(*keys, "id").agg(F.sum("_d").alias("_deg"))
    need = min_neighbors - 1 if count_self else min_neighbors
    cores = deg.filter(F.col("_deg") >= need).select(*keys, "id").transform(materialize)

    link_schema = T.StructType(key_fields + [
        T.StructField("id", T.LongType()), T.StructField("root", T.LongType()), T.StructField("core", T.BooleanType())])

    def links(ga, gb, same):
        xa, xb = _stack(ga["embedding"].to_numpy()), _stack(gb["embedding"].to_numpy())
        ii, jj, _ = _close_pairs(xa, xb, eps, same)
        sub = ga if same else pd.concat([ga, gb], ignore_index=True)
        if not same:
            jj = jj + len(ga)
        ids = sub["id"].to_numpy(dtype=np.int64)
        core = sub["_core"].to_numpy(dtype=bool)
        n = len(sub)
        big = np.iinfo(np.int64).max
        cc = core[ii] & core[jj]
        lab = _min_label_components(n, ii[cc], jj[cc], np.where(core, ids, big).astype(np.int64))
        touched = np.zeros(n, dtype=bool)
        touched[ii[cc]] = True
        touched[jj[cc]] = True
        core_rows = np.nonzero(touched & (lab != ids))[0]
        a = core[ii] & ~core[jj]
        b = core[jj] & ~core[ii]
        border_idx = np.concatenate([jj[a], ii[b]])
        border_root = np.concatenate([lab[ii[a]], lab[jj[b]]])
        if len(core_rows) == 0 and len(border_idx) == 0:
            return None
        pairs = pd.DataFrame({"_i": np.concatenate([core_rows, border_idx]),
                              "root": np.concatenate([lab[core_rows], border_root]),
                              "core": np.concatenate([np.ones(len(core_rows), bool), np.zeros(len(border_idx), bool)])})
        pairs = pairs.drop_duplicates()
        out = sub.iloc[pairs["_i"].to_numpy()][keys].reset_index(drop=True)
        out["id"] = ids[pairs["_i"].to_numpy()]
        out["root"] = pairs["root"].to_numpy()
        out["core"] = pairs["core"].to_numpy()
        return out

    flagged = blocked.join(cores.select("id", F.lit(True).alias("_core")), "id", "left").withColumn(
        "_core", F.coalesce("_core", F.lit(False)))
    lk = _per_unit(_units(flagged, keys, ["id", "embedding", "_core"]), keys, n_packs, links, link_schema, params.block_rows)
    lk = lk.transform(materialize)
    forest = lk.filter(F.col("core")).select(F.col("id").alias("id_a"), F.col("root").alias("id_b"))
    labels = connected_ids(forest, cores)
    core_rows = cores.join(labels, "id").select(*keys, "id", F.col("label").alias("cluster_id"),
                                               F.lit(True).alias("is_core"))
    roots = labels.select(F.col("id").alias("root"), F.col("label").alias("_l"))
    border = lk.filter(~F.col("core")).join(roots, "root").groupBy(*keys, "id").agg(
        F.min("_l").alias("cluster_id")).select(*keys, "id", "cluster_id", F.lit(False).alias("is_core"))
    return core_rows.unionByName(border)


def dbscan(points: DataFrame, keys: list[str], eps: float = DEFAULT.eps, min_neighbors: int = DEFAULT.min_neighbors,
           count_self: bool = False, params: Params = DEFAULT) -> DataFrame:
    """Cluster members of every group: (keys, id, cluster_id, is_core). Noise yields no row.

    ``points`` holds ``id`` (unique), the key columns and ``embedding``.
    An empty key list clusters all points together.
    """
    if not keys:
        points = points.withColumn("_all", F.lit(0))
        out = dbscan(points, ["_all"], eps, min_neighbors, count_self, params)
        return out.drop("_all")
    pts = points.select(*keys, "id", "embedding")
    sizes = group_sizes(pts, keys)
    stats = sizes.select(
        F.sum(F.when(F.col("_n") <= params.local_group_max, F.col("_n"))).alias("small_rows"),
        F.sum(F.when(F.col("_n") > params.local_group_max,
                     F.col("_n") * F.ceil(F.col("_n") / F.lit(params.block_rows)))).alias("big_rows"),
    ).first()
    small_rows, big_rows = int(stats["small_rows"] or 0), int(stats["big_rows"] or 0)
    small_keys = sizes.filter(F.col("_n") <= params.local_group_max).drop("_n")
    big_sizes = sizes.filter(F.col("_n") > params.local_group_max)
    result = None
    if small_rows:
        small = pts.join(small_keys, keys, "left_semi") if big_rows else pts
        result = _local_clusters(small, keys, _pack_count(small_rows, params.pack_rows, _parallelism(pts)), eps,
                                 min_neighbors, count_self)
    if big_rows:
        big = pts.join(big_sizes.drop("_n"), keys, "left_semi")
        dist = _distributed_clusters(big, big_sizes, keys, eps, min_neighbors, count_self, params, big_rows)
        result = dist if result is None else result.unionByName(dist)
    if result is None:
        spark = points.sparkSession
        schema = T.StructType(_schema_of(pts, keys) + [
            T.StructField("id", T.LongType()), T.StructField("cluster_id", T.LongType()),
            T.StructField("is_core", T.BooleanType())])
        return spark.createDataFrame([], schema)
    return result
