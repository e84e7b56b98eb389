"""Text-to-value rules shared by the readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional sign, surrounded by optional ASCII white
# space; group 1 is the number itself.
DECIMAL_TEXT = r"^[ \t\n\r\f\x0B]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[ \t\n\r\f\x0B]*$"


def decimal_text_to_double(text: Column) -> Column:
    """Read trimmed decimal text such as ``+41.117`` or ``-087.904`` as a double.

    Anything else (empty, ``n/a``, a Unicode minus sign, exponents) is null.
    """
    number = F.regexp_extract(text, DECIMAL_TEXT, 1)
    return F.when(text.rlike(DECIMAL_TEXT), number.try_cast("double"))


def blank_or_null(text: Column) -> Column:
    """True when text is null or holds only white space."""
    return text.isNull() | (F.trim(text) == "")
