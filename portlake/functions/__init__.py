"""Column expressions: the parsing rules of the feeds and the fact-building conditionals.

All are built-in Spark expressions, so they stay inside whole-stage code generation and are
independent of the session time zone.
"""

from portlake.functions.parsing import (
    format_instant,
    is_present,
    parse_instant,
    parse_key,
    parse_number,
    url_file_name,
)
from portlake.functions.rules import (
    effective_commodity,
    is_containerized,
    locality_bucket,
    net_weight,
    operation_period,
)

__all__ = [
    "effective_commodity",
    "format_instant",
    "is_containerized",
    "is_present",
    "locality_bucket",
    "net_weight",
    "operation_period",
    "parse_instant",
    "parse_key",
    "parse_number",
    "url_file_name",
]
