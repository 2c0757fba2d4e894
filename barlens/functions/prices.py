"""Price and volume expressions: buckets, shares, returns and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Close-price histogram buckets: right-closed five-unit ranges up to 50,
# then one open bucket for everything else (null and NaN closes included).
BUCKET_WIDTH = 5
BUCKET_UPPER = 50


def bucket_labels(width: int = BUCKET_WIDTH, upper: int = BUCKET_UPPER) -> list[str]:
    """Labels in bucket order: ``0-5``, ``5-10`` ... ``45-50``, ``>50``."""
    edges = list(range(0, upper + 1, width))
    return [f"{a}-{b}" for a, b in zip(edges, edges[1:])] + [f">{upper}"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Treat NaN as missing."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def is_present(c: str | Column) -> Column:
    """Non-null and, for doubles, not NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def price_bucket(close: str | Column = "close", width: int = BUCKET_WIDTH, upper: int = BUCKET_UPPER) -> Column:
    """Right-closed bucket label of a close; null and NaN fall in the last bucket.

    A ``when`` chain rather than ``width_bucket``/``ceil``: those put an
    edge value in the next bucket and send NaN to the first.
    """
    x = _col(close)
    labels = bucket_labels(width, upper)
    expr = None
    for i, label in enumerate(labels[:-1]):
        cond = x <= F.lit(float((i + 1) * width))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1])


def bucket_order(label: str | Column = "price_range", width: int = BUCKET_WIDTH, upper: int = BUCKET_UPPER) -> Column:
    """Ordinal of a bucket label, 1 for the first."""
    labels = F.array(*[F.lit(s) for s in bucket_labels(width, upper)])
    return F.array_position(labels, _col(label)).cast("int")


def relative_change(now: str | Column, before: str | Column, scale: int | None = 2) -> Column:
    """``(now - before) / before``, null on a zero divisor, rounded half away from zero."""
    x = F.try_divide(_col(now) - _col(before), _col(before))
    return x if scale is None else F.round(x, scale)


def share_of_total(part: str | Column, total: str | Column, factor: float = 1.0, scale: int = 4) -> Column:
    """A fraction (or percent, with ``factor=100``) of a total; null on a zero total."""
    x = F.try_divide(_col(part).cast("double"), _col(total).cast("double"))
    if factor != 1.0:
        x = x * F.lit(factor)
    return F.round(x, scale)


def share_label(name: str | Column, percent: str | Column) -> Column:
    """``Banks: 25.0%``; null when either part is null."""
    return F.concat(_col(name), F.lit(": "), _col(percent).cast("string"), F.lit("%"))


def candle_direction(open_: str | Column = "open", close: str | Column = "close") -> Column:
    """``up`` only when open < close; flat, null or NaN bars are ``down``."""
    o, c = _col(open_), _col(close)
    up = o.isNotNull() & c.isNotNull() & ~F.isnan(o) & ~F.isnan(c) & (o < c)
    return F.when(up, "up").otherwise("down")


def output_name(template: str, key: str | Column) -> Column:
    """A target name from a key: ``{}`` is replaced by the lower-cased key."""
    prefix, _, suffix = template.partition("{}")
    return F.concat(F.lit(prefix), F.lower(_col(key)), F.lit(suffix))


def batch_file_stem(batch: str | Column) -> Column:
    """``stock_NN``: the batch number zero-padded to two digits at least."""
    return F.format_string("stock_%02d", _col(batch))
