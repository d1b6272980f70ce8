"""Vectors scaled to whole numbers, which the vector operators share.

Whole numbers make scores and distances exact, so that results don't depend on
the order in which a cluster adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_integers(vector, scale: float) -> np.ndarray | None:
    """floor(scale * x) per component; None if anything is missing or not finite."""
    if vector is None:
        return None
    numbers = np.asarray(vector, np.float64)
    if not np.isfinite(numbers).all():
        return None
    scaled = np.floor(numbers * scale)
    if (np.abs(scaled) >= 2.0**63).any():
        raise ValueError("a scaled component exceeds 64 bits; choose a smaller scale")
    return scaled.astype(np.int64)


def whole_vectors(table: DataFrame, vector_col: str, scale: float, **columns: Column) -> DataFrame:
    """The given columns, and `vector`: floor(scale * component) as packed 64-bit numbers.

    Rows whose vector is null, or holds a null or a number that isn't finite, are left out.
    Whole-number columns must not hold nulls.
    """
    wanted = table.select(*[column.alias(name) for name, column in columns.items()], F.col(vector_col).alias("vector"))
    types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in wanted.schema if field.name != "vector")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [None if (whole := to_integers(v, scale)) is None else whole.tobytes() for v in batch["vector"]]
            batch = batch.assign(vector=pd.Series(packed, batch.index, object))
            yield batch[batch["vector"].notna()]

    return wanted.mapInPandas(pack, f"{types}, vector binary")


def matrix(packed: pd.Series, width: int | None = None) -> np.ndarray:
    """Packed vectors as rows; components that a shorter vector lacks are zero."""
    if width is None:
        width = max((len(data) // 8 for data in packed), default=0)
    out = np.zeros((len(packed), width), np.int64)
    for row, data in enumerate(packed):
        out[row, : len(data) // 8] = np.frombuffer(data, np.int64)
    return out
