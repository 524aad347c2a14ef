"""Pass input columns through an operator without name collisions with its internal columns."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def pack_row() -> Column:
    """Pack all columns into a single struct named ``row``."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and add ``result_cols``, replacing columns with the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    result_struct = struct(*(col.alias(name) for name, col in result_cols.items()))
    unpacked_df = df.select("row", result_struct.alias(temp_col)).select(
        "row.*", temp_col
    )
    return unpacked_df.withColumns(
        {name: F.col(temp_col)[name] for name in result_cols}
    ).drop(temp_col)
