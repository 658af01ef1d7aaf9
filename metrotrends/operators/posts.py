"""Validation and enrichment of incoming posts.

``clean_posts`` is the shared front door: later jobs consume its rows as
"clean posts". Rejected rows keep their original columns plus a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrotrends.config import DEFAULT, Params
from metrotrends.functions.geo import valid_lat_lon
from metrotrends.functions.text import normalize_for_embedding, normalize_topic, parse_iso_instant
from metrotrends.functions.vectors import norm
from metrotrends.operators.locate import with_location
from metrotrends.operators.ordering import in_ranges

CLEAN_COLUMNS = ["id", "topic", "ts", "lat", "lon", "text", "embedding", "location_id", "d_trend_id", "d_location_id"]


def distinct_ids(posts: DataFrame) -> DataFrame:
    """One row per id. Rows that share an id are identical copies, so whole-row
    distinct is exact and runs as a hash aggregate with map-side combining."""
    return posts.distinct()


def usable_embedding(emb, dim: int):
    """The vector when it has ``dim`` elements and a nonzero norm, else null.

    A nonzero norm means some element is nonzero, which ``exists`` finds at
    the first such element instead of summing all squares.
    """
    return F.when((F.size(emb) == dim) & F.exists(emb, lambda x: x != 0), emb)


def checked_posts(posts: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Posts with parsed time, normalised topic and a reject reason (null when kept).

    The checks are per row and copies are identical, so callers filter
    before removing copies and only kept rows are shuffled.
    """
    p = posts
    ts = parse_iso_instant(F.col("timestamp"))
    topic = normalize_topic(F.col("topic"))
    reason = (
        F.when(ts.isNull(), F.lit("bad_timestamp"))
        .when(topic.isNull(), F.lit("bad_topic"))
        .when(~valid_lat_lon(F.col("lat"), F.col("lon")), F.lit("bad_coordinates"))
    )
    return p.select(
        "*", ts.alias("ts"), topic.alias("topic_n"), reason.alias("reason"),
    )


def clean_posts(posts: DataFrame, metros: DataFrame, params: Params = DEFAULT,
                columns: list[str] | None = None, event_time_delay: str | None = None) -> DataFrame:
    """Kept posts: parsed instant, normalised topic, usable embedding or null, nearest metro.

    ``columns`` narrows the output (``id`` is always kept). Copies are removed
    on the narrowed rows, so unused columns, such as the vectors, are never read.
    On a stream, ``event_time_delay`` sets the watermark on ``ts`` before copies
    are removed, so the state that remembers seen rows is evicted as time passes.
    """
    want = [c for c in CLEAN_COLUMNS if columns is None or c in columns or c == "id"]
    kept = checked_posts(posts, params).filter(F.col("reason").isNull())
    exprs = {
        "id": F.col("id"), "topic": F.col("topic_n").alias("topic"), "ts": F.col("ts"), "lat": F.col("lat"),
        "lon": F.col("lon"), "text": F.col("text"),
        "embedding": usable_embedding(F.col("embedding"), params.vector_dim).alias("embedding"),
        "d_trend_id": F.col("d_trend_id"), "d_location_id": F.col("d_location_id"),
    }
    base = [c for c in want if c != "location_id"]
    if "location_id" in want:
        base = list(dict.fromkeys(base + ["lat", "lon"]))
    if event_time_delay is not None and "ts" not in base:
        base.append("ts")
    kept = kept.select(*[exprs[c] for c in base])
    if event_time_delay is not None:
        kept = kept.withWatermark("ts", event_time_delay)
    kept = distinct_ids(kept)
    if "location_id" in want:
        kept = with_location(kept, metros, params.max_km)
    return kept.select(*want)


def rejected_posts(posts: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Quarantined posts: the raw columns and why they were rejected."""
    return distinct_ids(checked_posts(posts, params).filter(F.col("reason").isNotNull()).drop("ts", "topic_n"))


def clean_report(posts: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row: rows read, repeated copies, distinct rejected and kept ids."""
    per_id = posts.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    checked = distinct_ids(checked_posts(posts, params).select("id", "reason"))
    j = per_id.join(checked, "id")
    return j.agg(
        F.sum("copies").alias("read"),
        F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
    )


def located_posts(posts: DataFrame, metros: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Distinct posts with valid coordinates, their nearest metro within range and its distance."""
    p = distinct_ids(posts.select("id", "lat", "lon").filter(valid_lat_lon(F.col("lat"), F.col("lon"))))
    return with_location(p, metros, params.max_km, keep_km=True).select("id", "location_id", "km")


def vector_status(posts: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per distinct id: element count, norm and whether the vector may enter similarity work."""
    p = distinct_ids(posts.select("id", "embedding"))
    emb = F.col("embedding")
    n = F.size(emb)
    nrm = norm(emb.cast("array<double>"))
    return p.select(
        "id",
        F.when(emb.isNotNull(), n).cast("int").alias("n"),
        F.when(emb.isNotNull(), nrm).alias("norm"),
        F.when(emb.isNull(), "null").when(n != params.vector_dim, "bad_length")
        .when(nrm == 0, "zero").otherwise("ok").alias("status"),
    )


def normalized_text(posts: DataFrame, stop_words: list[str]) -> DataFrame:
    """Per distinct id with text: the text as the embedding model is given it."""
    p = distinct_ids(posts.select("id", "text").filter(F.col("text").isNotNull()))
    return p.select("id", normalize_for_embedding(F.col("text"), stop_words).alias("processed_text"))


def late_posts(clean: DataFrame, delay_s: int = 900, ranges: int | None = None) -> DataFrame:
    """Posts whose time trails the latest earlier-arrived post by more than ``delay_s``.

    Arrival order is id order. The prefix maximum is computed in ranges of ids
    that hold about equally many posts, however sparse the ids are: a summary
    (one row per range) gives every range the maximum of all ranges before it,
    and a window inside each range finishes the job, so no task holds the
    whole table.
    """
    df = in_ranges(clean.select("id", "ts"), ["id"], ranges)
    range_max = df.groupBy("_pid").agg(F.max("ts").alias("_max"))
    w_before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = range_max.select("_pid", F.max("_max").over(w_before).alias("_carry"))
    w_in = Window.partitionBy("_pid").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    j = df.withColumn("_local", F.max("ts").over(w_in)).join(carry, "_pid")
    out = j.withColumn("max_prior_ts", F.greatest(F.col("_local"), F.col("_carry")))
    late = out.filter(F.col("ts") < F.col("max_prior_ts") - F.expr(f"INTERVAL {int(delay_s)} SECONDS"))
    behind_us = F.unix_micros(F.col("max_prior_ts")) - F.unix_micros(F.col("ts"))
    return late.select("id", "ts", "max_prior_ts", F.floor(behind_us / 1000000).cast("long").alias("behind_s"))
