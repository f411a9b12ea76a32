"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of text: the ASCII white space
# characters (space, tab, line feed, vertical tab, form feed, carriage
# return) and the Unicode space separators (no-break space, Ogham space
# mark, en quad through hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space).
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020"  # tab, line feed, vertical tab, form feed, CR, space
    "\u00a0\u1680"  # no-break space, Ogham space mark
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"  # en quad .. hair space
    "\u2028\u2029"  # line separator, paragraph separator
    "\u202f\u205f\u3000"  # narrow no-break, medium mathematical, ideographic space
)


def trim_spaces(col: Column) -> Column:
    """Trim white space, Unicode spaces included, from both ends."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def clean_text(col: Column) -> Column:
    """Trim and turn the empty string into NULL; case is kept."""
    trimmed = trim_spaces(col.cast("string"))
    return F.when(trimmed != "", trimmed)
