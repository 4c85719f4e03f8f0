"""Provider symbol normalisation.

A requested symbol is stripped of surrounding white space (tabs, line breaks
and Unicode's blanks included) and lower-cased; the display symbol is its upper-case form
and the derived asset id is ``asset-`` plus the symbol with '.' turned to '-'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of Unicode, and the four separators that ASCII reserves for files, groups, records and units.
WHITE_SPACE = r"(?U)[\s\x1C-\x1F]"


def strip(text: Column) -> Column:
    """The text without white space at its ends."""
    return F.regexp_replace(text, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def normalize_symbol(symbol: Column) -> Column:
    """Strip all surrounding white space (not only blanks) and lower-case."""
    return F.lower(strip(symbol))


def display_symbol(normalized: Column) -> Column:
    return F.upper(normalized)


def asset_id_for_symbol(normalized: Column, explicit: Column | None = None) -> Column:
    """The explicit asset id when given, else ``asset-`` + symbol with dots as dashes."""
    derived = F.concat(F.lit("asset-"), F.translate(normalized, ".", "-"))
    return derived if explicit is None else F.coalesce(explicit, derived)
