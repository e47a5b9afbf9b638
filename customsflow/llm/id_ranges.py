"""Documents cut into ranges of ids, for work that follows the order of the ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A NULL id comes before all others.
NO_ID = -(1 << 63)


def id_order() -> Column:
    return F.coalesce("doc_id", F.lit(NO_ID))


def range_cuts(documents: DataFrame, ranges: int) -> np.ndarray:
    """Ids that cut the documents into about as many ranges of equal row counts."""
    shares = [i / ranges for i in range(1, ranges)]
    if not shares:
        return np.zeros(0, dtype=np.int64)
    cuts = documents.select(F.percentile_approx("doc_id", shares, 100 * ranges).alias("cuts")).first()["cuts"]
    return np.unique(np.array(cuts or [], dtype=np.int64))


def range_of(order: Column, cuts: np.ndarray) -> Column:
    """Number of the range, from 0, by ascending id; equal ids share a range."""
    @F.pandas_udf("int")
    def number(orders: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, orders.to_numpy()))

    return number(order)
