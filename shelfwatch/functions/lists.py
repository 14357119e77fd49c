"""Decoding of list text such as ``[0, 500, 10079]`` or ``{0,500,10079}`` into arrays.

A list is an opening bracket or brace, elements separated by commas, and the
matching closing mark; white space may surround the list and its elements and
``[]`` / ``{}`` are empty lists.  Minute elements are whole numbers (a
fraction of zeros is allowed) within 32-bit range; value elements are decimal
or exponent numbers, or a missing-value token.  Anything else does not decode
and gives null, so callers can report it.  Everything is a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that stand for a missing value element.
MISSING_TOKENS = ("nan", "NaN", "NULL", "null", "None")

_SPACE = " \t\n\x0b\f\r"
_WHOLE = r"[+-]?[0-9]+(?:\.0*)?"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_MISSING = "|".join(MISSING_TOKENS)
_FORMS = {"bracket": ("[", "]"), "brace": ("{", "}")}


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(_SPACE))


def list_form(text: Column) -> Column:
    """'bracket', 'brace' or null, from the first character after leading white space."""
    start = F.substring(_strip(text), 1, 1)
    return F.when(start == "[", "bracket").when(start == "{", "brace")


def _numbers(text: Column, forms: tuple[str, ...], element: str) -> Column:
    """``array<double>`` from a list of one of ``forms`` in which each element matches ``element``, else null.

    ``nan`` gives NaN and other missing-value tokens null.  One search over the text checks all elements, and
    one cast reads them.
    """
    stripped = _strip(text)
    paired = F.lit(False)
    for form in forms:
        opening, closing = _FORMS[form]
        paired = paired | (stripped.startswith(opening) & stripped.endswith(closing))
    inner = stripped.substr(F.lit(2), F.length(stripped) - 2)
    # Each match starts where the one before it ends, so nothing is left of a sound list.
    rest = F.regexp_replace(F.concat(inner, F.lit(",")), rf"\G\s*(?:{element})\s*,", "")
    return F.when(paired & (_strip(inner) == ""), F.array().cast("array<double>")).when(
        paired & (rest == ""), F.split(inner, ",", -1).try_cast("array<double>")
    )


def _nan_as_null(values: Column) -> Column:
    return F.transform(values, lambda v: F.nanvl(v, F.lit(None).cast("double")))


def decode_minutes(text: Column, forms: tuple[str, ...] = ("bracket", "brace"), allow_missing: bool = False) -> Column:
    """``array<int>`` from list text, or null when it does not decode.

    With ``allow_missing`` a missing-value token decodes to a null element.
    """
    values = _nan_as_null(_numbers(text, forms, f"{_WHOLE}|{_MISSING}")) if allow_missing else _numbers(text, forms, _WHOLE)
    # As the only element of an array, the list is decoded once for both the test and the result.
    within = F.filter(F.array(values), lambda a: F.forall(a, lambda v: v.isNull() | v.between(-2147483648.0, 2147483647.0)))
    return F.get(within, F.lit(0)).cast("array<int>")


def decode_values(text: Column, forms: tuple[str, ...] = ("bracket", "brace"), keep_nan: bool = False) -> Column:
    """``array<double>`` from list text, missing-value tokens and NaN as null; null when it does not decode.

    With ``keep_nan`` the tokens ``nan`` and ``NaN`` give NaN elements.
    """
    values = _numbers(text, forms, f"{_NUMBER}|{_MISSING}")
    return values if keep_nan else _nan_as_null(values)


def decode_week(text: Column) -> Column:
    """Date from exactly ``dd.mm.yyyy`` text of a real calendar date, else null."""
    return F.when(text.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(text, "dd.MM.yyyy"))


def encode_braces(values: Column, element_type: str) -> Column:
    """Brace list text ``{a,b}`` with null elements as NULL; ``{}`` when empty, null when null."""
    if element_type == "int":
        text = F.transform(values, lambda v: F.coalesce(v.cast("string"), F.lit("NULL")))
    else:
        text = F.transform(
            values,
            lambda v: F.when(v.isNull(), F.lit("NULL"))
            .when(F.isnan(v), F.lit("NaN"))
            .otherwise(v.cast("string")),
        )
    return F.when(values.isNotNull(), F.concat(F.lit("{"), F.array_join(text, ","), F.lit("}")))


def encode_python_list(values: Column, element_type: str) -> Column:
    """Python list text ``[a, b]`` with null elements as None and NaN as nan; null when null."""
    text = F.array_join(values.cast("array<string>"), ", ", "None")
    if element_type != "int":
        text = F.replace(text, F.lit("NaN"), F.lit("nan"))
    return F.when(values.isNotNull(), F.concat(F.lit("["), text, F.lit("]")))
