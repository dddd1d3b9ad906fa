"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation; only ``fold_text`` needs Python (Unicode normalisation has no
built-in) and it is applied to the small dimension tables only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempbands.functions.bands import DEFAULT_BANDS, Bands

ALL = "ALL"

# The four observation types a weather reading may carry.
VALID_OBS_TYPES = ("TMAX", "TMIN", "TAVG", "TOBS")

# Plausible air temperatures in kelvin, inclusive (-100 C to 65 C).
MIN_KELVIN = 173.15
MAX_KELVIN = 338.15

# Department numbers in use.
MIN_DEPT = 1
MAX_DEPT = 99


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """A DATE as ``yyyyMMdd`` text, the day key shared with readings."""
    return F.date_format(_col(c), "yyyyMMdd")


def location_key(state, name) -> Column:
    """State, one space, station name; NULL when either part is NULL."""
    return F.concat(_col(state), F.lit(" "), _col(name))


def kelvin_to_fahrenheit(c) -> Column:
    """Kelvin to Fahrenheit as ``k * 9 / 5 - 459.67``, in that order.

    The order matters for values on band edges: other algebraically equal
    forms round differently and move a few values across an edge.
    """
    return _col(c) * F.lit(9) / F.lit(5) - F.lit(459.67)


def band_index(temp_f, bands: Bands = DEFAULT_BANDS) -> Column:
    """Index of the right-closed band holding ``temp_f``.

    NaN goes to the hottest band; NULL stays NULL.
    """
    t = _col(temp_f)
    expr = F.when(t.isNull(), F.lit(None)).when(F.isnan(t), F.lit(bands.count - 1))
    for i, edge in enumerate(bands.edges):
        expr = expr.when(t <= F.lit(float(edge)), F.lit(i))
    return expr.otherwise(F.lit(bands.count - 1)).cast("int")


def dept_text(c) -> Column:
    """Department number as decimal text; NULL stays NULL."""
    return _col(c).cast("string")


def valid_date_text(c) -> Column:
    """True when text is eight digits forming a real calendar date."""
    c = _col(c)
    return F.coalesce(
        c.rlike("^[0-9]{8}$") & F.try_to_date(c, "yyyyMMdd").isNotNull(),
        F.lit(False),
    )


def text_to_date(c) -> Column:
    """``yyyyMMdd`` text to DATE; NULL when it is not a real date."""
    c = _col(c)
    return F.when(valid_date_text(c), F.try_to_date(c, "yyyyMMdd"))


def dept_order_keys(c) -> list[Column]:
    """Viewer order of departments: ALL, then numeric, then other text, NULL last."""
    c = _col(c)
    number = c.try_cast("bigint")
    return [
        F.when(c == F.lit(ALL), 0).when(number.isNotNull(), 1).when(c.isNotNull(), 2).otherwise(3),
        number.asc_nulls_last(),
        c.asc_nulls_last(),
    ]


def fold_text(c) -> Column:
    """Unicode NFC, trimmed, inner whitespace runs to one space, upper case.

    A Pandas UDF (Arrow batches), since Spark has no Unicode normalisation.
    The function is defined here so that it is shipped to executors by value.
    """

    def fold_series(s: pd.Series) -> pd.Series:
        def fold_one(text):
            return " ".join(unicodedata.normalize("NFC", text).split()).upper()

        return s.map(fold_one, na_action="ignore")

    return F.pandas_udf(fold_series, T.StringType())(_col(c))


__all__ = [
    "ALL",
    "Bands",
    "DEFAULT_BANDS",
    "MAX_DEPT",
    "MAX_KELVIN",
    "MIN_DEPT",
    "MIN_KELVIN",
    "VALID_OBS_TYPES",
    "band_index",
    "date_key",
    "dept_order_keys",
    "dept_text",
    "fold_text",
    "kelvin_to_fahrenheit",
    "location_key",
    "text_to_date",
    "valid_date_text",
]
