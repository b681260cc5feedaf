"""Merging region labels for the histogram."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The histogram's default merge: Moscow city and Moscow oblast, spelled as stored,
# double-quote characters included, become one combined label.
MOSCOW_LABELS = ('"Москва"', '"Московская область"')
MOSCOW_MERGED = '"Москва и Московская область"'


def merge_labels(region: Column | str, members: Iterable[str] = MOSCOW_LABELS,
                 label: str = MOSCOW_MERGED) -> Column:
    """``label`` when the value equals one of ``members`` exactly, else the value itself."""
    region = F.col(region) if isinstance(region, str) else region
    return F.when(region.isin(*list(members)), F.lit(label)).otherwise(region)
