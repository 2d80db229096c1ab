"""Column expressions shared by the jobs; all are built-in Spark functions."""

from tubeledger.functions.columns import (
    EPOCH_NTZ, HANDLE_CHARS, extract_handle, from_epoch, from_iso,
    is_recent, join_ids, month_label, month_parts, month_start, normalize_tag,
    parse_counter, strip_handle,
)

__all__ = [
    "EPOCH_NTZ", "HANDLE_CHARS", "extract_handle", "from_epoch",
    "from_iso", "is_recent", "join_ids", "month_label", "month_parts", "month_start",
    "normalize_tag", "parse_counter", "strip_handle",
]
