"""Cosine-similarity pairs within groups, and matching of items to live trends.

``similar_pairs`` uses the same bounded block-pair plan as the density
clustering's neighbour search: a group of n items is split into
``ceil(n / block_rows)`` hash blocks, every block pair is one unit of work
scored with a NumPy matrix product, and only pairs over the threshold leave
the task. Candidates found on normalised vectors are re-scored exactly as
dot / (|a| |b|) from the stored values.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrotrends.config import DEFAULT, Params
from metrotrends.functions.vectors import dot_sized, norm

_CANDIDATE_SLACK = 1e-7


def _unit_rows(vals) -> tuple[np.ndarray, np.ndarray]:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vals])
    n = np.sqrt(np.einsum("ij,ij->i", x, x))
    return x, n


def similar_pairs(items: DataFrame, keys: list[str], id_col: str, vec_col: str, threshold: float,
                  inclusive: bool = True, params: Params = DEFAULT) -> DataFrame:
    """Pairs (keys, a, b, cosine) of one group with a < b and cosine over ``threshold``.

    Items with a missing, empty or zero vector pair with nothing.
    """
    dim_ok = (F.size(vec_col) > 0) & (F.aggregate(F.col(vec_col).cast("array<double>"), F.lit(0.0),
                                                  lambda a, v: a + v * v) > 0)
    pts = items.select(*keys, F.col(id_col).alias("_id"), F.col(vec_col).cast("array<double>").alias("_v")).filter(
        F.col("_v").isNotNull() & dim_ok)
    sizes = pts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    work = sizes.select(F.sum(F.col("_n") * F.ceil(F.col("_n") / F.lit(params.block_rows))).alias("w")).first()["w"]
    n_packs = max(1, int(items.sparkSession.sparkContext.defaultParallelism), math.ceil((work or 0) / params.pack_rows))
    nb = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(params.block_rows))).cast("int")
    blocked = pts.join(sizes, keys).withColumn("_b", nb).withColumn(
        "_blk", F.pmod(F.xxhash64("_id"), F.col("_b")).cast("int"))
    units = blocked.select(*keys, "_id", "_v", "_blk", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("_c"))
    units = units.select(*keys, "_id", "_v", "_blk", F.least("_blk", "_c").alias("_lo"),
                         F.greatest("_blk", "_c").alias("_hi"))
    id_type = pts.schema["_id"].dataType
    out_schema = T.StructType([pts.schema[k] for k in keys] + [
        T.StructField("a", id_type), T.StructField("b", id_type), T.StructField("cosine", T.DoubleType())])
    ucols = keys + ["_lo", "_hi"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, g in pdf.groupby(ucols, dropna=False, sort=False):
            lo, hi = int(g["_lo"].iloc[0]), int(g["_hi"].iloc[0])
            ga, gb = (g, g) if lo == hi else (g[g["_blk"] == lo], g[g["_blk"] == hi])
            if len(ga) == 0 or len(gb) == 0:
                continue
            xa, na = _unit_rows(ga["_v"].to_numpy())
            xb, nb_ = _unit_rows(gb["_v"].to_numpy())
            sim = (xa / na[:, None]) @ (xb / nb_[:, None]).T
            cand = sim >= threshold - _CANDIDATE_SLACK
            if lo == hi:
                cand = np.triu(cand, k=1)
            ii, jj = np.nonzero(cand)
            if len(ii) == 0:
                continue
            exact = np.einsum("ij,ij->i", xa[ii], xb[jj]) / (na[ii] * nb_[jj])
            keep = exact >= threshold if inclusive else exact > threshold
            ii, jj, exact = ii[keep], jj[keep], exact[keep]
            if len(ii) == 0:
                continue
            ida, idb = ga["_id"].to_numpy()[ii], gb["_id"].to_numpy()[jj]
            swap = ida > idb
            sub = ga.iloc[ii][keys].reset_index(drop=True)
            sub["a"] = np.where(swap, idb, ida)
            sub["b"] = np.where(swap, ida, idb)
            sub["cosine"] = exact
            parts.append(sub)
        if not parts:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in out_schema.fields})
        return pd.concat(parts, ignore_index=True)

    packed = units.withColumn("_pack", F.pmod(F.xxhash64(*ucols), F.lit(n_packs)))
    return packed.groupBy("_pack").applyInPandas(run, out_schema).filter(F.col("a") != F.col("b"))


def match_to_live_trends(items: DataFrame, trends: DataFrame, item_key: str, at: str, vec: str,
                         params: Params = DEFAULT, bucket_s: int = 3600) -> DataFrame:
    """Best live trend of each item's (location_id, topic) with cosine strictly over the local threshold.

    A trend is live at time t when start <= t and (no end or t < end). Trends
    are listed for those hours of their life in which their metro and topic
    have items, and items meet only the trends of their hour. The earliest
    start wins, then the smallest trend_id. Returns (item_key, trend_id, cosine).
    """
    key = ["location_id", "topic"]
    hour = lambda ts: F.floor(F.unix_seconds(ts) / bucket_s)
    it = items.select(item_key, *key, F.col(at).alias("_at"), F.col(vec).cast("array<double>").alias("_vec"),
                      hour(F.col(at)).alias("_hour")).withColumn("_vn", norm(F.col("_vec")))
    tr = trends.select("trend_id", *key, F.col("centroid").cast("array<double>").alias("_c"), "start", "end").withColumn(
        "_cn", norm(F.col("_c")))
    live = tr.join(it.select(*key, "_hour").distinct(), key).filter(
        (F.col("_hour") >= hour(F.col("start"))) & (F.col("end").isNull() | (F.col("_hour") <= hour(F.col("end")))))
    j = it.join(live, [*key, "_hour"]).filter(
        (F.col("start") <= F.col("_at")) & (F.col("end").isNull() | (F.col("_at") < F.col("end"))))
    # Norms are computed once per item and per trend; each candidate pair only needs the dot product.
    ok = (F.size("_vec") == F.size("_c")) & (F.col("_vn") > 0) & (F.col("_cn") > 0)
    product = dot_sized(F.col("_vec"), F.col("_c"), params.vector_dim)
    j = j.withColumn("cosine", F.when(ok, product / (F.col("_vn") * F.col("_cn"))))
    j = j.filter(F.col("cosine") > params.local_threshold)
    best = j.groupBy(item_key).agg(F.min_by(F.struct("trend_id", "cosine"), F.struct("start", "trend_id")).alias("_m"))
    return best.select(item_key, F.col("_m.trend_id").alias("trend_id"), F.col("_m.cosine").alias("cosine"))
