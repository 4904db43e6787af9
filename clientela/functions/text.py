"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: ASCII, tabs, no-break and other Unicode spaces.
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"

# Accented capitals and the plain letters they fold to.
_ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜ"
_PLAIN = "AAAAAEEEEIIIIOOOOOUUUU"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_code(c) -> Column:
    """Portfolio code as stored in the catalogue: trimmed and upper-cased; null stays null."""
    return F.upper(strip_spaces(c))


def normalize_operation(c) -> Column:
    """Change-feed operation: trimmed, upper-cased and without accents."""
    folded = F.translate(F.upper(strip_spaces(c)), _ACCENTED, _PLAIN)
    return F.regexp_replace(folded, r"\p{M}", "")
