"""Unicode normalisation (NFC), which Spark SQL has no built-in function for.

It runs as an Arrow-batched pandas UDF and is meant to be applied to distinct
values only (labels, titles), after Spark has reduced the rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Python workers may not have this package on their path: ship the code of
# this module with each task instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(c: Column) -> Column:
    """The string in Unicode normalisation form C."""
    return _nfc(c)
