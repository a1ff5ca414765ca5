"""Column expressions shared by every report."""

from quarterbook.functions.dates import parse_dmy
from quarterbook.functions.text import (
    COMPANY_MUNICIPALITY_ALIASES,
    UNIT_MUNICIPALITY_ALIASES,
    apply_aliases,
    ascii_name,
    fold,
    institution_type,
    split_list,
    strip_marks,
)

__all__ = [
    "COMPANY_MUNICIPALITY_ALIASES", "UNIT_MUNICIPALITY_ALIASES", "apply_aliases",
    "ascii_name", "fold", "institution_type", "parse_dmy",
    "split_list", "strip_marks",
]
