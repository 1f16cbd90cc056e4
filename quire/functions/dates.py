"""Date parsing with explicit formats: a value that is not a real date in one
of the accepted forms becomes NULL and the row is kept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms of a partnership date, with the shape each must have exactly.
DATE_FORMS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
]


def parse_date(c: Column | str, forms: list[tuple[str, str]] | None = None) -> Column:
    """First form whose shape matches and that names a real date (and time)."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for shape, fmt in forms or DATE_FORMS:
        parsed = F.when(col.rlike(shape), F.to_date(F.try_to_timestamp(col, F.lit(fmt))))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out
