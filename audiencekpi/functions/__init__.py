"""Column-level helpers built only from Spark built-ins (no Python UDFs)."""

from audiencekpi.functions.numbers import as_number, is_plain_number, round_kpi
from audiencekpi.functions.text import name_matches, normalise_rule_text, rule_text
from audiencekpi.functions.dates import epoch_to_date_text, in_window, monday_of

__all__ = [
    "as_number",
    "is_plain_number",
    "round_kpi",
    "name_matches",
    "normalise_rule_text",
    "rule_text",
    "epoch_to_date_text",
    "in_window",
    "monday_of",
]
