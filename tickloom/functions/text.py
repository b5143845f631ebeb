"""Text cleaning functions for titles and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, nullif, regexp_extract, when

from tickloom.functions import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes plain spaces only."""
    return btrim(text, lit(WHITE_SPACE))


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def absolute_url(href: ColumnOrName, page_url: ColumnOrName) -> Column:
    """Prefix ``href`` with the scheme and host of ``page_url``, unless it already starts with ``http``."""
    href = as_column(href)
    origin = regexp_extract(page_url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)
    return when(href.startswith("http"), href).otherwise(concat(origin, href))
