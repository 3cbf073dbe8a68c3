"""Label tests: exact or lenient comparison, gates and text folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplymart import schemas

# Ignores letter case and trailing spaces, but not accents or other spaces.
LENIENT_COLLATION = "UTF8_LCASE_RTRIM"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: str | Column, lenient: bool = False) -> Column:
    """The key as compared in joins and label tests."""
    c = _col(c)
    return F.collate(c, LENIENT_COLLATION) if lenient else c


def label_is(c: str | Column, label: str, lenient: bool = False) -> Column:
    """Whether a label equals ``label``; NULL labels never match."""
    return F.coalesce(match_key(c, lenient) == F.lit(label), F.lit(False))


def label_gate(c: str | Column, label: str, value: Column | int = 1, lenient: bool = False) -> Column:
    """``value`` where the label matches, else 0."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.when(label_is(c, label, lenient), v).otherwise(F.lit(0))


def anomaly_flag(quantity: str | Column) -> Column:
    """Labels negative quantities; zero and NULL are not anomalies."""
    q = _col(quantity)
    return F.when(q < 0, F.lit(schemas.ANOMALY)).otherwise(F.lit(schemas.NO_ANOMALY))


def net_movement(type_col: str | Column, quantity: str | Column) -> Column:
    """Signed stock change of a movement: inbound adds, outbound removes."""
    t, q = _col(type_col), _col(quantity)
    return (
        F.when(t == F.lit(schemas.MOVE_INBOUND), q)
        .when(t == F.lit(schemas.MOVE_OUTBOUND), -q)
        .otherwise(F.lit(0).cast("bigint"))
    )


def fold_label(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return " ".join(bare.casefold().split())


@F.pandas_udf(T.StringType())
def fold_text(texts: pd.Series) -> pd.Series:
    """Text folded for loose label comparison.

    Case-folded, with accents and other combining marks removed in any Unicode
    form, outer white space trimmed and inner runs of white space collapsed to
    one space.  Apply it to distinct labels (after a ``groupBy``), not to every
    row: it is an Arrow-batched Python step.
    """
    return texts.map(fold_label)
