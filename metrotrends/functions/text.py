"""String column expressions: timestamp parsing, topic cleanup, tokenisers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrotrends.config import KEEP_SHORT_TERMS, KEYWORD_STOP_WORDS, TOPICS

# ISO 8601 date-time with seconds, an optional fraction and a Z or +-HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def parse_iso_instant(s: Column) -> Column:
    """The instant an ISO 8601 text denotes, null when the text is not of that form."""
    return F.when(s.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(s))


def normalize_topic(topic: Column) -> Column:
    """Trimmed, upper-cased topic when it is one of the five known ones, else null."""
    t = F.upper(F.regexp_replace(topic, r"^\s+|\s+$", ""))
    return F.when(t.isin(*TOPICS), t)


def keyword_tokens(text: Column) -> Column:
    """Tokens of the keyword extractor: lower case, non [a-z0-9] replaced by spaces, stop words out.

    Repeated tokens are kept; a null text has no tokens.
    """
    cleaned = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^a-z0-9\s]", " ")
    # Whole tokens that are stop words are blanked in one regex pass, then
    # the split drops empty strings: built-in functions only, no per-token lambda.
    stop = r"(?<!\S)(?:" + "|".join(KEYWORD_STOP_WORDS) + r")(?!\S)"
    return F.array_remove(F.split(F.regexp_replace(cleaned, stop, " "), r"\s+"), "")


def english_stop_words(spark) -> list[str]:
    """Spark ML's English stop-word list, used by the embedding normaliser."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


def _regex_words(words) -> str:
    special = set("\\.[]{}()*+?^$|-")
    return "|".join("".join("\\" + ch if ch in special else ch for ch in w) for w in words)


def normalize_for_embedding(text: Column, stop_words: list[str], keep: tuple = KEEP_SHORT_TERMS) -> Column:
    """Lower case, delete everything but letters, digits and white space of any script,
    split on white space, drop stop words and tokens under 3 characters (except ``keep``).

    Dropped tokens are removed by one regex pass over the text and white space
    is collapsed, so the job uses built-in string functions only.
    """
    stop = [w for w in stop_words if w not in keep]
    cleaned = F.regexp_replace(F.lower(text), r"(?U)[^\p{L}\p{N}\s]", "")
    drop = (r"(?U)(?<!\S)(?!(?:" + _regex_words(keep) + r")(?!\S))(?:\S{1,2}|" + _regex_words(stop)
            + r")(?!\S)")
    return F.trim(F.regexp_replace(F.regexp_replace(cleaned, drop, " "), r"(?U)\s+", " "))


def utc_text(ts: Column, pattern: str) -> Column:
    """``ts`` formatted as UTC wall time, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def parse_utc_text(text: Column, pattern: str) -> Column:
    """Inverse of ``utc_text``: the instant of a UTC wall-time text."""
    return F.from_utc_timestamp(F.to_timestamp(text, pattern), F.current_timezone())
