"""Column-level helpers: label lookup, pattern matching, names, versions and dates.

Every helper returns a Spark Column built from built-in functions, so it stays
inside whole-stage code generation and needs no Python at run time.
"""

from fleetpulse.functions.labels import clean_labels, label_value, labels_text
from fleetpulse.functions.patterns import full_match, label_equals
from fleetpulse.functions.names import package_name, split_version, numeric_version_key
from fleetpulse.functions.timefmt import (
    to_micros,
    micros_to_ts,
    parse_report_date,
    format_report_date,
    utc_micros,
)

__all__ = [
    "clean_labels",
    "label_value",
    "labels_text",
    "full_match",
    "label_equals",
    "package_name",
    "split_version",
    "numeric_version_key",
    "to_micros",
    "micros_to_ts",
    "parse_report_date",
    "format_report_date",
    "utc_micros",
]
