"""Customer spend buckets for dish prices.

The report's buckets use whole-number bounds, inclusive at both ends, so a price
of 199.50 or 499.01 falls through every range and lands in ``500+``, as does a
NULL price. ``contiguous=True`` gives half-open ranges without gaps and leaves a
NULL price without a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket labels with their inclusive whole-number bounds, as the report defines them.
SPEND_BUCKETS = [
    ("100-199", 100, 199),
    ("200-299", 200, 299),
    ("300-499", 300, 499),
]
UNDER_LABEL = "under 100"
TOP_LABEL = "500+"


def spend_bucket(price: Column | str, contiguous: bool = False) -> Column:
    """Label a price with its spend bucket."""
    p = F.col(price) if isinstance(price, str) else price
    if contiguous:
        expr = F.when(p < 100, UNDER_LABEL)
        for label, low, high in SPEND_BUCKETS:
            expr = expr.when((p >= low) & (p < high + 1), label)
        return F.when(p.isNotNull(), expr.otherwise(TOP_LABEL))
    expr = F.when(p < 100, UNDER_LABEL)
    for label, low, high in SPEND_BUCKETS:
        expr = expr.when(p.between(low, high), label)
    return expr.otherwise(TOP_LABEL)
