"""Null-safe numeric cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed ranges of the raw audio features that are rescaled to [0, 1].
FEATURE_RANGES: dict[str, tuple[float, float]] = {
    "key": (0.0, 11.0),
    "loudness": (-60.0, 0.0),
    "tempo": (50.0, 250.0),
    "time_signature": (3.0, 7.0),
}
# Audio features that already lie in [0, 1] and are only clamped.
UNIT_FEATURES = ["danceability", "energy", "speechiness", "acousticness",
                 "instrumentalness", "liveness", "valence"]


def nan_to_null(col: Column) -> Column:
    """NaN becomes null, so that NaN and missing behave alike."""
    return F.when(~F.isnan(col), col)


def clip_unit(col: Column) -> Column:
    """Clamp to [0, 1]; null stays null (``least/greatest`` would turn null into a bound)."""
    return F.when(col < 0, F.lit(0.0)).when(col > 1, F.lit(1.0)).otherwise(col)


def scale_range(col: Column, lo: float, hi: float) -> Column:
    """``clip((x - lo) / (hi - lo), 0, 1)`` with nulls kept."""
    return clip_unit((col.cast("double") - F.lit(lo)) / F.lit(hi - lo))


def outside(col: Column, lo: float | None, hi: float | None) -> Column:
    """True for a non-null value outside the inclusive bounds."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (col < lo)
    if hi is not None:
        cond = cond | (col > hi)
    return col.isNotNull() & cond
