"""Column expressions shared by readers, operators and jobs."""

from loggerlake.functions.parsing import (
    PLAIN_NUMBER,
    first_parsed,
    format_index,
    parse_timestamp,
    plain_number,
)
from loggerlake.functions.labels import clean_warning, join_labels, normalize_label

__all__ = [
    "PLAIN_NUMBER",
    "first_parsed",
    "format_index",
    "parse_timestamp",
    "plain_number",
    "clean_warning",
    "join_labels",
    "normalize_label",
]
