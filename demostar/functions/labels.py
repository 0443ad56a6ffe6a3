"""Label expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _canonical(labels: pd.Series) -> pd.Series:
    return labels.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower()
    )


def canonical_label(c: str | Column) -> Column:
    """Canonical spelling: Unicode NFC, outer white space removed, lower case.

    Spark has no built-in Unicode normaliser, so this runs as an Arrow-batched
    pandas UDF. Apply it to distinct labels only, never to raw feed lines.
    """
    return _canonical(F.col(c) if isinstance(c, str) else c)
