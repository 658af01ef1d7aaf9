"""Constants and tunable parameters of the trend engine.

Every operator takes its thresholds from a frozen ``Params`` object so that a
whole run is described by one value; the defaults are the detector's
published behaviour.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The five message topics the map and the detector know about.
TOPICS = ("SPORT", "FINANCES", "TECH", "ENTERTAINMENT", "POLITICS")

# Stop words of the in-cluster TF-IDF keyword extractor, in its own order.
KEYWORD_STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "has", "he",
    "in", "is", "it", "its", "of", "on", "that", "the", "to", "was", "were",
    "will", "with", "this", "but", "they", "have", "had", "what", "when",
    "where", "who", "which", "why", "how",
)

# Short terms the embedding normaliser always keeps, whatever their length.
KEEP_SHORT_TERMS = ("ai", "ml", "ui", "ux", "os", "tv", "uk", "us", "eu")

EARTH_RADIUS_KM = 6371.0
WEB_MERCATOR_RADIUS_M = 6378137.0
# Latitude limit of the square Web Mercator world.
MERCATOR_MAX_LAT = 85.0511287798

EVENT_ACTIVATED = "TREND_ACTIVATED"
EVENT_DEACTIVATED = "TREND_DEACTIVATED"
EVENT_STATS = "TREND_STATS"
EVENT_TILE_INDEX = "TREND_TILE_INDEX"
TREND_LOCAL = "TREND_TYPE_LOCAL"
TREND_GLOBAL = "TREND_TYPE_GLOBAL"
DATA_TYPE_TIMESERIES = "DATA_TYPE_TIMESERIES"
DATA_TYPE_GEO = "DATA_TYPE_GEO"


@dataclass(frozen=True)
class Params:
    # Density clustering of embeddings.
    eps: float = 0.7
    min_neighbors: int = 10
    vector_dim: int = 32
    # The same for vectors made from word counts, in which texts of one story lie further apart.
    text_dim: int = 256
    text_eps: float = 0.95
    text_threshold: float = 0.55
    # Similarity thresholds: strict for local matching, inclusive for promotion.
    local_threshold: float = 0.8
    global_threshold: float = 0.8
    min_members: int = 3
    # Location lookup.
    max_km: float = 100.0
    # Windows.
    stats_window: str = "5 minutes"
    cluster_window_s: int = 600
    watermark: str = "15 minutes"
    # Detector lifecycle.
    cluster_interval_s: int = 60
    max_pending: int = 20
    keep_unmatched_s: int = 600
    idle_s: int = 7200
    # Map statistics.
    cell_m: float = 1000.0
    zooms: tuple = (3, 6, 9, 12)
    tile_caps: dict = field(default_factory=lambda: {3: 5, 6: 20, 9: 50, 12: 100})
    merged_points_cap: int = 100
    keywords_k: int = 5
    samples_k: int = 10
    # Physical tuning: largest clustering group handled inside one task,
    # rows per block when a larger group is split into block pairs, and posts
    # of one metro and topic that the detector takes at a time.
    local_group_max: int = 2048
    block_rows: int = 1024
    pack_rows: int = 50000
    slice_rows: int = 20000


DEFAULT = Params()
