"""Item-name normalisation, used to report spelling variants of one class.

Spark has no built-in Unicode NFC normalisation, so this is an Arrow-batched
pandas UDF. Callers apply it to distinct names only, after an aggregation,
never to every detection row. The UDF body is self-contained, so executors
need nothing of this package installed to run it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_name(name: str) -> str:
    """NFC, trim both ends, collapse inner white-space runs to one space, lower case."""
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


def normalized_item_name(names: Column) -> Column:
    """Column expression applying ``normalize_name`` to a string column; null stays null."""

    def normalize_batch(batch: pd.Series) -> pd.Series:
        import unicodedata as ud

        return batch.map(lambda s: None if s is None else " ".join(ud.normalize("NFC", s).split()).lower())

    return F.pandas_udf(normalize_batch, T.StringType())(names)
