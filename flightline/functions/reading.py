"""Reading rules that turn delivered text into typed values.

Surrounding white space is ignored.  A double column takes decimal numbers and
keeps ``NaN`` as NaN; an int column takes whole numbers, also written with a
zero fraction (``7.0`` is 7); a date column takes real calendar dates written
``yyyy-MM-dd``.  Any other text, and an empty field, becomes null.  String
columns keep their text exactly.

Every rule is a guarded ``try_cast``: a regular expression states the accepted
spelling and the cast decides the value, so a malformed token yields null rather
than an error under ANSI mode, and the work stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted spellings, applied to the trimmed text.  The patterns document the
# grammar; the readers below test it with character whitelists (``ltrim``) plus
# a successful cast, which accepts exactly the same strings and is cheaper per
# value than a regular expression or ``translate``.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
NAN_TEXT = "NaN"
_DIGITS = "0123456789"
# Characters removed from both ends before reading a number or a date.
WHITE_SPACE = " \t\n\r\f\v"


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col.cast("string"), F.lit(WHITE_SPACE))


def _only(s: Column, chars: str) -> Column:
    """True when every character of ``s`` is one of ``chars``."""
    return F.ltrim(s, F.lit(chars)) == F.lit("")


def read_double(c: Column | str) -> Column:
    """Decimal text to double; ``NaN`` stays NaN; anything else is null.

    Digits, signs, one point and an exponent are the only characters allowed;
    within them the cast accepts exactly the decimal grammar above (it rejects
    misplaced signs, points or exponents), so words such as ``Infinity`` and
    suffixed or hexadecimal forms stay null.
    """
    s = _text(c)
    return (
        F.when(_only(s, _DIGITS + "+-.eE"), s.try_cast(T.DoubleType()))
        .when(s == F.lit(NAN_TEXT), F.lit(float("nan")))
        .otherwise(F.lit(None).cast(T.DoubleType()))
    )


def read_int(c: Column | str, target: T.DataType = T.IntegerType()) -> Column:
    """Whole-number text (optionally with a zero fraction) to int (or ``target``); out-of-range is null."""
    s = _text(c)
    whole = F.substring_index(s, ".", 1)
    fraction = F.when(F.instr(s, ".") > 0, F.substring(s, F.instr(s, ".") + 1, 1 << 30)).otherwise(F.lit(""))
    valid = _only(whole, _DIGITS + "+-") & _only(fraction, "0")
    return F.when(valid, whole.try_cast(target)).otherwise(F.lit(None).cast(target))


def read_bigint(c: Column | str) -> Column:
    """Whole-number text to a 64-bit number, by the rule of :func:`read_int`."""
    return read_int(c, T.LongType())


def read_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar date to date; anything else is null."""
    s = _text(c)
    # The cast takes no other dash than these two in ten characters.
    shaped = (F.length(s) == 10) & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-") & _only(s, _DIGITS + "-")
    return F.when(shaped, s.try_cast(T.DateType())).otherwise(F.lit(None).cast(T.DateType()))


def read_string(c: Column | str) -> Column:
    """Text is kept exactly: case, spaces and Unicode are untouched."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(T.StringType())


_READERS = {"double": read_double, "int": read_int, "bigint": read_bigint, "date": read_date, "string": read_string}


def read_as(c: Column | str, type_name: str, source_type: T.DataType | None = None) -> Column:
    """Apply the reading rule for ``type_name``.

    When the source column already has the target type (a typed Parquet column,
    say) its values pass unchanged: a value of the right type never fails.
    """
    col = F.col(c) if isinstance(c, str) else c
    target = {"double": T.DoubleType(), "int": T.IntegerType(), "bigint": T.LongType(), "date": T.DateType(),
              "string": T.StringType()}[type_name]
    if source_type is not None and source_type == target:
        return col
    if source_type is not None and not isinstance(source_type, T.StringType) and type_name != "string":
        # Numeric or date input of another type: null unless the value survives the conversion and back.
        converted = col.try_cast(target)
        return F.when(converted.try_cast(source_type) == col, converted)
    return _READERS[type_name](col)
