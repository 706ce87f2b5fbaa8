"""Helpers for cleaning string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in `trim` strips only ASCII spaces."""
    trimmed = F.trim(text)
    # Trimming by a character set is several times slower, so skip it when both ends are visible ASCII.
    is_clean = trimmed.between("!", "~") & F.substring(trimmed, -1, 1).between("!", "~")
    return F.when(is_clean, trimmed).otherwise(F.btrim(trimmed, F.lit(WHITE_SPACE)))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
