"""Calling a small Python function for each row, for the few checks that no built-in expression can make."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def row_wise_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap a function of plain Python values so that rows travel in Arrow batches. Structs are dicts."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(column.to_pylist() for column in columns))), arrow_type
        )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, spark_type)
