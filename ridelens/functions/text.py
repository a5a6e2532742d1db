"""Text cleaning as Column expressions.

Spark's ``trim`` removes only the ASCII space, while the ride feeds carry tabs,
no-break spaces and other Unicode white space. Trimming uses ``btrim`` with
the full White_Space set (no regular expression); the title pattern uses a
Java regular expression with ``(?U)``, where ``\\s`` is Unicode white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_unicode(c: ColumnOrName) -> Column:
    """Removes leading and trailing Unicode white space (no regular expression)."""
    return F.btrim(as_column(c), F.lit(WHITE_SPACE))


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL or for text made only of white space (never NULL itself)."""
    return F.coalesce(trim_unicode(c) == F.lit(""), F.lit(True))


def is_whitespace_only(c: ColumnOrName) -> Column:
    """True for non-empty text made only of white space; NULL stays NULL."""
    col = as_column(c)
    return (col != F.lit("")) & (trim_unicode(col) == F.lit(""))


def trailing_digits(c: ColumnOrName) -> Column:
    """The last one or two ASCII digits that end the text, else NULL.

    ``X125`` gives ``25``: only two digits are ever read.
    """
    return F.regexp_substr(as_column(c), F.lit("[0-9]{1,2}$"))


def strip_titles(c: ColumnOrName, titles: tuple[str, ...]) -> Column:
    """Drops one final white-space run followed by a title, then trims.

    Matching is case-sensitive, so ``md`` stays and ``MD PhD`` loses only ``PhD``.
    """
    alternatives = "|".join(titles)
    pattern = rf"(?U)\s+({alternatives})$"
    return trim_unicode(F.regexp_replace(as_column(c), pattern, ""))
