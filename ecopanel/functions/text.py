"""Text helpers that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _name_normal_form(names: pd.Series) -> pd.Series:
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower()
    )


@F.pandas_udf(T.StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip())


def plain_name(c: Column | str) -> Column:
    """NFC Unicode form without surrounding white space; for distinct names, not every row."""
    return _plain_name(F.col(c) if isinstance(c, str) else c)


def name_normal_form(c: Column | str) -> Column:
    """NFC Unicode form, surrounding white space removed, lower case.

    Two names with equal normal forms differ only by white space, case or Unicode form.
    Spark has no Unicode normalisation function, so this runs as an Arrow-batched pandas
    function; callers apply it to distinct names, not to every row.
    """
    return _name_normal_form(F.col(c) if isinstance(c, str) else c)
