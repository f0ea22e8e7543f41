"""Address and text normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The all-zero address: the "from" of a mint and the "to" of a burn.
ZERO_ADDRESS = "0x" + "0" * 40

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space, tabs included (`trim` keeps tabs)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_address(c) -> Column:
    """Trim white space and lower-case; NULL stays NULL."""
    return F.lower(strip(c))


def is_blank(c) -> Column:
    """True for NULL or white-space-only text."""
    return _col(c).isNull() | (strip(c) == "")
