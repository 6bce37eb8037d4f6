"""Selecting rows by id without shuffling the rows that cannot match.

A set of ids becomes a bit field of one fixed size. A clear bit proves that an id is not in the
set, so those rows are decided where they are read; only the others take part in an exact join. The
field is as large for any number of ids: with very many it only spares fewer rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

FILTER_BITS = 1 << 23


def id_filter(ids: DataFrame, id_col: str) -> np.ndarray:
    """The bit field of ``ids``, as 64-bit words."""
    slot = F.pmod(F.col(id_col), F.lit(FILTER_BITS))
    words = (ids.where(F.col(id_col).isNotNull())
             .select(F.shiftright(slot, 6).cast("int").alias("word"), (slot % 64).cast("int").alias("at"))
             .distinct().groupBy("word").agg(F.expr("bit_or(shiftleft(1L, at))").alias("bits")).toPandas())
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def may_contain(field: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """False for each id that is certainly not in the set."""
    slot = ids % FILTER_BITS
    return (field[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1


def _maybe(ids: DataFrame, id_col: str):
    field = id_filter(ids, id_col)

    @F.pandas_udf("boolean")
    def maybe(values: pd.Series) -> pd.Series:
        return pd.Series(may_contain(field, values.fillna(0).to_numpy(np.int64)) & values.notna().to_numpy())

    return maybe


def rows_with_ids(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows whose id is in ``ids``."""
    maybe = _maybe(ids, id_col)
    return rows.where(maybe(id_col)).join(ids.select(id_col).distinct(), id_col, "left_semi").select(rows.columns)


def rows_without_ids(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows whose id is NULL or not in ``ids``."""
    maybe = _maybe(ids, id_col)
    return (rows.where(~maybe(id_col))
            .unionByName(rows.where(maybe(id_col)).join(ids.select(id_col).distinct(), id_col, "left_anti")
                         .select(rows.columns)))
