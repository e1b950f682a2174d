"""What the vector operators share: which vectors count, and vectors as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there, holds something, and all of it is finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    return np.stack(vectors.to_numpy()).astype(np.float64)
