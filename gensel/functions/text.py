"""Text normalisation that Spark has no built-in for, as Arrow-batched pandas UDFs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normal_form(name: str) -> str:
    """NFKC form, case-folded, trimmed, inner white-space runs reduced to one space."""
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


@pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    """Column form of :func:`normal_form`; NULL stays NULL."""
    return names.map(lambda s: None if s is None else normal_form(s))
