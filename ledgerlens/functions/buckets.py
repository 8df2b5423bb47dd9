"""Time buckets and date-text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export spellings of a bucket key, by unit.
BUCKET_TEXT_FORMATS = {"hour": "yyyy-MM-dd-HH", "minute": "yyyy-MM-dd-HH-mm"}

# Date spellings found in hourly bar exports, tried in this order; the first pattern that
# fits the whole text wins. The last one allows a trailing colon ("2024/3/5-7:").
PRICE_DATE_PATTERNS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy/M/d H:mm",
    "yyyy-MM-dd-HH-mm",
    "yyyy-MM-dd-HH",
    "yyyy/M/d-H[:]",
)


def bucket(ts, unit: str = "hour") -> Column:
    """Start of the UTC hour or minute of ``ts`` (session time zone must be UTC)."""
    if unit not in BUCKET_TEXT_FORMATS:
        raise ValueError(f"unit must be one of {sorted(BUCKET_TEXT_FORMATS)}, got {unit!r}")
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc(unit, col)


def bucket_text(ts, unit: str = "hour") -> Column:
    """The bucket as export text, 'yyyy-MM-dd-HH' or 'yyyy-MM-dd-HH-mm'."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, BUCKET_TEXT_FORMATS[unit])


def parse_date_text(text, patterns=PRICE_DATE_PATTERNS) -> Column:
    """Timestamp from date text under the first pattern that parses the whole text, else null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(p)) for p in patterns])
