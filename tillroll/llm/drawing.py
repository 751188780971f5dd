"""Drawing a bounded sample of rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """Up to ``most`` of ``rows``, chosen by a hash of ``keys`` and so the same in every run.

    Rows are thinned where they lie, so little more than the sample is moved.
    """
    place = F.pmod(F.xxhash64(F.lit(5), *keys), F.lit(1 << 40))
    share = min(1.0, 1.2 * (most + 100) / max(rows.count(), 1))
    return rows.filter(place < int(share * (1 << 40))).orderBy(place, *keys).limit(most)
