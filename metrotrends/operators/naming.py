"""Trend names from a caller-supplied namer, with cleanup and the keyword fallback."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_STRIP = re.compile(r'["\.,]')


def clean_name(answer) -> str | None:
    """The namer's answer without double quotes, periods and commas, ends trimmed; None if empty."""
    if answer is None:
        return None
    text = _STRIP.sub("", str(answer)).strip()
    return text or None


def fallback_name(keywords) -> str:
    return "_".join(list(keywords or [])[:3])


def name_with(trends: DataFrame, keys: list[str], namer) -> DataFrame:
    """(keys, name): ``namer(keywords[:5], samples[:10])`` per trend, cleaned, else the fallback.

    Runs in ``mapInPandas``, so a namer that calls a model service is invoked
    from the executors in Arrow batches.
    """
    schema = T.StructType([trends.schema[k] for k in keys] + [T.StructField("name", T.StringType())])

    def run(batches):
        for pdf in batches:
            names = []
            for kws, samples in zip(pdf["keywords"], pdf["samples"]):
                kws = list(kws) if kws is not None else []
                smp = [s for s in (list(samples) if samples is not None else [])][:10]
                try:
                    got = clean_name(namer(kws[:5], smp))
                except Exception:
                    got = None
                names.append(got if got else fallback_name(kws))
            out = pdf[keys].copy()
            out["name"] = names
            yield out

    return trends.select(*keys, "keywords", "samples").mapInPandas(run, schema)
