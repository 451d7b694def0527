"""Join keys between price tickers and sector-sheet symbols.

A sheet symbol is ``<company>: <TICKER>``, ``<group>: <company>: <TICKER>`` or a
bare ticker, sometimes lower case or padded with tabs or no-break spaces.  Both
sides are reduced to the same key: the text after the last ``": "``, stripped
of Unicode white space and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (``(?U)`` makes ``\s`` match U+00A0 too;
# Spark's ``trim`` only removes ASCII spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def ticker_key(c: Column | str) -> Column:
    """Key of a price ticker: stripped and upper-cased."""
    return F.upper(strip_space(c))


def symbol_key(c: Column | str) -> Column:
    """Key of a sheet symbol: text after the last ``": "``, stripped, upper-cased."""
    return F.upper(strip_space(F.substring_index(_col(c), ": ", -1)))
