"""Text expressions: widths, padding, document numbers, flags and name folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut(col: Column | str, width: int) -> Column:
    """First ``width`` characters (code points); NULL stays NULL."""
    return F.substring(F.col(col) if isinstance(col, str) else col, 1, width)


def pad_number(col: Column | str, width: int) -> Column:
    """Zero-pad a number's decimal text to ``width``; longer values are kept whole.

    Widening instead of cutting keeps distinct numbers distinct. NULL stays NULL.
    """
    text = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def year_suffix(year: Column | str) -> Column:
    """``year mod 2000`` as unpadded text: 2024 -> '24', 2005 -> '5', 1998 -> '1998'."""
    y = F.col(year) if isinstance(year, str) else year
    return (y % 2000).cast("string")


def document_number(number: Column | str, year: Column | str, width: int, prefix: str = "") -> Column:
    """``prefix`` + padded number + '/' + year suffix; NULL when a part is NULL."""
    return F.concat(F.lit(prefix), pad_number(number, width), F.lit("/"), year_suffix(year))


def hidden_flag(status: Column | str) -> Column:
    """'N' (visible) when the status is exactly 'A', otherwise 'S' (NULL included)."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == F.lit("A"), F.lit("N")).otherwise(F.lit("S"))


def yes_no(cond: Column) -> Column:
    """'S' when ``cond`` is true, else 'N' (NULL counts as false)."""
    return F.when(cond, F.lit("S")).otherwise(F.lit("N"))


def blank_to_null(col: Column | str) -> Column:
    """NULL for NULL, empty or all-blank text; the value otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.trim(c) == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def _fold_batch(names):
    import unicodedata

    import pandas as pd

    def fold(value):
        if value is None or (isinstance(value, float) and pd.isna(value)):
            return None
        composed = unicodedata.normalize("NFC", value)
        bare = "".join(ch for ch in unicodedata.normalize("NFD", composed)
                       if not unicodedata.combining(ch))
        out = " ".join(bare.upper().split())
        return out or None

    return names.map(fold)


def fold_name(col: Column | str) -> Column:
    """Name key that ignores case, accents, decomposition form and extra blanks.

    Canonical composition, then decomposition with combining marks dropped,
    upper case, trim and white-space collapsing; empty results become NULL.
    Spark has no Unicode normaliser, so this one step runs as an Arrow-batched
    pandas UDF; everything around it stays in the JVM.
    """
    from pyspark.sql.functions import pandas_udf

    udf = pandas_udf(_fold_batch, "string")
    return udf(F.col(col) if isinstance(col, str) else col)


def _plain_batch(texts):
    import unicodedata

    def plain(value):
        return "".join(ch for ch in unicodedata.normalize("NFD", value) if not unicodedata.combining(ch)).lower() if isinstance(value, str) else None

    return texts.map(plain)


def plain_letters(col: Column | str) -> Column:
    """Text in lower case without accents, everything else as it was; NULL stays NULL."""
    from pyspark.sql.functions import pandas_udf

    return pandas_udf(_plain_batch, "string")(F.col(col) if isinstance(col, str) else col)
