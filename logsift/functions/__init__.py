"""Column expressions and constants for the access-log rules."""

from logsift.functions.columns import (
    any_hit,
    collector,
    distinct_in_order,
    hit,
    host,
    is_hidden_file,
    is_valid_client_id,
    log_day,
    second_field,
    split_records,
    start_time,
)
from logsift.functions.patterns import (
    EXCLUDE_KEYWORDS,
    FREQUENCY_KEYWORDS,
    INCLUDE_KEYWORDS,
)

__all__ = [
    "EXCLUDE_KEYWORDS",
    "FREQUENCY_KEYWORDS",
    "INCLUDE_KEYWORDS",
    "any_hit",
    "collector",
    "distinct_in_order",
    "hit",
    "host",
    "is_hidden_file",
    "is_valid_client_id",
    "log_day",
    "second_field",
    "split_records",
    "start_time",
]
