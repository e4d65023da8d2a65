"""Column helpers shared by all operators: value parsers, blank tests and rule matching."""

from sparkmigrate.functions.columns import (
    TS_FORMAT,
    is_blank,
    not_blank,
    parse_bool,
    parse_exact_true,
    parse_int32,
    parse_ts,
    regex_is_valid,
    strip_slashes,
)
from sparkmigrate.functions.rules import (
    first_match,
    rule_arrays,
)

__all__ = [
    "TS_FORMAT",
    "is_blank",
    "not_blank",
    "parse_bool",
    "parse_exact_true",
    "parse_int32",
    "parse_ts",
    "regex_is_valid",
    "strip_slashes",
    "first_match",
    "rule_arrays",
]
