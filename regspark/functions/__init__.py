"""Column functions: code-page decoding, field splitting, keys, labels, ratios, text."""

from regspark.functions.codepage import decode_cp1251, has_unmapped_byte, REPLACEMENT_CHAR
from regspark.functions.fields import (
    drop_leading_field, split_quoted_fields, reject_reason, normalize_key,
    CITY_MARKER_PATTERN, REASONS,
)
from regspark.functions.labels import merge_labels, MOSCOW_LABELS, MOSCOW_MERGED
from regspark.functions.numeric import rounded_ratio

__all__ = [
    "decode_cp1251", "has_unmapped_byte", "REPLACEMENT_CHAR",
    "drop_leading_field", "split_quoted_fields", "reject_reason", "normalize_key",
    "CITY_MARKER_PATTERN", "REASONS",
    "merge_labels", "MOSCOW_LABELS", "MOSCOW_MERGED",
    "rounded_ratio",
]
