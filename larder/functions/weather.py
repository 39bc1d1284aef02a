"""Weather value helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Provider spellings of city names and the names the catalogs use.
CITY_ALIASES = {
    "München": "Munich",
    "Frankfurt am Main": "Frankfurt",
    "Köln": "Cologne",
}


def normalised_city(col: Column | str) -> Column:
    """Exact-match rename of provider city spellings; anything else unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    out = c
    for src, dst in reversed(list(CITY_ALIASES.items())):
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def condition_class(col: Column | str) -> Column:
    """Display class of a weather condition; first matching test wins."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    return (
        F.when(c.contains("rain") | c.contains("drizzle") | c.contains("thunder"), "rain")
        .when(c.contains("snow"), "snow")
        .when(c.contains("cloud"), "cloud")
        .when(c.contains("clear"), "clear")
        .otherwise("other")
    )
