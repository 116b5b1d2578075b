"""Text cleaning: null tokens and name normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four field values that the delivery format declares as missing.
# Matched exactly: case-sensitive and without trimming.
NULL_TOKENS = ("", "\\N", "NULL", "NUL")


def null_tokens(col: Column | str) -> Column:
    """Turn the delivery's null tokens into real nulls; other text is kept as is."""
    c = F.col(col) if isinstance(col, str) else col
    # one short call per field: long generated code is interpreted instead of compiled
    return F.when(F.find_in_set(c, F.lit(",".join(NULL_TOKENS))) == 0, c)


@F.pandas_udf(T.StringType())
def _nfc_clean(s: pd.Series) -> pd.Series:
    return s.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower(),
        na_action="ignore",
    )


@F.pandas_udf(T.StringType())
def _nfc_strip(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip(), na_action="ignore")


def nfc_strip(col: Column | str) -> Column:
    """NFC form (composed accents) with outer white space removed, case kept.

    Spark has no built-in for NFC, so it runs as a pandas UDF: apply to distinct values.
    """
    return _nfc_strip(F.col(col) if isinstance(col, str) else col)


def clean_name(col: Column | str) -> Column:
    """NFC form, outer white space removed, Unicode lower case.

    Case, blanks around the name and accent composition then no longer tell
    two spellings of one place apart. Apply to distinct values.
    """
    return _nfc_clean(F.col(col) if isinstance(col, str) else col)
