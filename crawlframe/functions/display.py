"""Human-readable formatting of sizes, URLs and fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    regexp_extract,
    substring,
    substring_index,
    when,
)

from crawlframe.functions import urls
from crawlframe.functions.columns import ColumnOrName, as_column, null_if_empty

# Base-1000 size units, from 1000 bytes up.
_SIZE_UNITS = ("kB", "MB", "GB", "TB", "PB", "EB")
_NAME_WIDTH = 120


def size_text(size: ColumnOrName) -> Column:
    """Format a byte count like '999 B' or '1.13 kB', using decimals for exact half-up rounding."""
    size = as_column(size)
    formatted = concat(size.cast("string"), lit(" B"))
    for power, unit in enumerate(_SIZE_UNITS, start=1):
        scaled = F.round(size.cast("decimal(19,0)") * expr(f"1E-{3 * power}BD"), 2)
        scaled_text = concat(scaled.cast("string"), lit(f" {unit}"))
        formatted = when(size >= 1000**power, scaled_text).otherwise(formatted)
    return formatted


def short_name(url: ColumnOrName) -> Column:
    """Shorten a URL to the part after its last slash, falling back to its host and port."""
    last_segment = null_if_empty(substring_index(urls.relative_part(url), "/", -1))
    return substring(coalesce(last_segment, urls.host_and_port(url)), 1, _NAME_WIDTH)


def short_gid(gid: ColumnOrName) -> Column:
    """Return the first five characters of a fingerprint's checksum."""
    return regexp_extract(gid, r"-([A-Za-z0-9]{1,5})[A-Za-z0-9]*\z", 1)
