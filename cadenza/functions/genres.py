"""Genre categories from free-text tags by fixed, ordered substring rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre rules in priority order: (category, substrings).  The first category
# with a substring found in any lower-cased tag wins, so rule order decides
# (``synth-pop`` is electronic).  No match gives ``other``.
GENRE_RULES: list[tuple[str, list[str]]] = [
    ("hip-hop", ["hip-hop", "hip hop", "rap", "trap", "drill", "grime"]),
    ("electronic", ["electronic", "edm", "house", "techno", "electro", "dubstep", "trance", "synth"]),
    ("jazz", ["jazz", "bebop", "swing", "blues"]),
    ("r-n-b", ["r&b", "rnb", "soul", "funk", "neo soul"]),
    ("country", ["country", "bluegrass", "americana"]),
    ("classical", ["classical", "orchestra", "symphony", "chamber", "opera", "baroque"]),
    ("latin", ["latin", "reggaeton", "salsa", "cumbia", "bossa nova"]),
    ("folk", ["folk", "singer-songwriter"]),
    ("rock", ["rock", "metal", "punk", "grunge", "indie rock", "alternative"]),
    ("pop", ["pop"]),
]
NO_MATCH = "other"
NO_ARTIST = "unknown"

# Fallback search seeds when a listener's artists carry no tags.
FALLBACK_SEED_GENRES = ["pop", "rock", "hip-hop", "electronic", "jazz", "r-n-b", "country", "classical"]


def _matches_any(lowered: Column, patterns: list[str]) -> Column:
    cond = None
    for p in patterns:
        c = lowered.contains(p)
        cond = c if cond is None else (cond | c)
    return cond


def _tag_matcher(patterns: list[str]):
    def matches(g: Column) -> Column:
        return _matches_any(F.lower(g), patterns)
    return matches


def tag_category(tag: Column, rules=GENRE_RULES, default: str = NO_MATCH) -> Column:
    """Category of one tag."""
    lowered = F.lower(tag)
    expr = None
    for category, patterns in rules:
        cond = _matches_any(lowered, patterns)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(default)


def tags_category(tags: Column, rules=GENRE_RULES, default: str = NO_MATCH) -> Column:
    """Category of a tag list: the first rule with a pattern in any lower-cased tag."""
    safe = F.coalesce(tags, F.array().cast("array<string>"))
    expr = None
    for category, patterns in rules:
        cond = F.exists(safe, _tag_matcher(patterns))
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return expr.otherwise(default)


def _sql_any(lowered: str, patterns: list[str]) -> str:
    return " OR ".join(f"contains({lowered}, '{p}')" for p in patterns)


def tag_category_sql(tag: str) -> str:
    """DuckDB form of :func:`tag_category` for oracle queries."""
    parts = [f"WHEN {_sql_any(f'lower({tag})', ps)} THEN '{cat}'" for cat, ps in GENRE_RULES]
    return "CASE " + " ".join(parts) + f" ELSE '{NO_MATCH}' END"


def tags_category_sql(tags: str) -> str:
    """DuckDB form of :func:`tags_category` for oracle queries."""
    parts = []
    for cat, ps in GENRE_RULES:
        cond = f"coalesce(list_bool_or(list_transform(coalesce({tags}, []), lambda g: {_sql_any('lower(g)', ps)})), false)"
        parts.append(f"WHEN {cond} THEN '{cat}'")
    return "CASE " + " ".join(parts) + f" ELSE '{NO_MATCH}' END"
