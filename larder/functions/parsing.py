"""Turning export text into typed values.

The exports hold every value as text. A value is missing when it is null or
exactly one of the tokens below (case and spaces as written, nothing is
trimmed). Anything else that does not parse aborts the job with
``raise_error``, so a bad file never loads half-parsed. With ``what=None`` such
a value becomes null instead, for jobs that set bad lines aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no value" in the exports, as the ingest job recognises it.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# \z, unlike $, does not accept a line feed at the end.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]{0,2}0*)?\z"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, tokens=MISSING_TOKENS) -> Column:
    """True when the text is null or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def nullify_missing(c, tokens=MISSING_TOKENS) -> Column:
    """The text, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(is_missing(c, tokens), F.lit(None).cast("string")).otherwise(c)


def _fail(what: str | None, c: Column) -> Column:
    if what is None:
        return F.lit(None)
    return F.raise_error(F.concat(F.lit(f"cannot parse {what}: '"), c, F.lit("'")))


def parse_integer_text(c, what: str | None = "integer") -> Column:
    """Integer text, or decimal text with a zero fraction ('1234.0' is 1234)."""
    s = nullify_missing(c)
    return (F.when(s.isNull(), F.lit(None).cast("bigint"))
            .when(s.rlike(INTEGER_TEXT),
                  F.coalesce(F.regexp_extract(s, r"^([+-]?[0-9]+)", 1).try_cast("bigint"), _fail(what, s).cast("bigint")))
            .otherwise(_fail(what, s).cast("bigint")))


def parse_decimal_text(c, precision: int = 18, scale: int = 2, what: str | None = "amount") -> Column:
    """Decimal text with at most ``scale`` fraction digits besides zeros at the end, kept exactly."""
    s = nullify_missing(c)
    pattern = DECIMAL_TEXT if scale == 2 else rf"^[+-]?[0-9]+(\.[0-9]{{0,{scale}}}0*)?\z"
    dtype = f"decimal({precision},{scale})"
    return (F.when(s.isNull(), F.lit(None).cast(dtype))
            .when(s.rlike(pattern), F.coalesce(s.try_cast(dtype), _fail(what, s).cast(dtype)))
            .otherwise(_fail(what, s).cast(dtype)))


def parse_timestamp_text(c, what: str | None = "timestamp") -> Column:
    """'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' (midnight) as a timestamp without zone."""
    s = nullify_missing(c)
    return (F.when(s.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(s.rlike(DATETIME_TEXT) | s.rlike(DATE_TEXT),
                  F.coalesce(s.try_cast("timestamp_ntz"), _fail(what, s).cast("timestamp_ntz")))
            .otherwise(_fail(what, s).cast("timestamp_ntz")))
