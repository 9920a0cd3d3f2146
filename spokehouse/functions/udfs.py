"""Register UDFs for use in SQL. Registering an existing name replaces the function."""

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import udf


def register_sql_function(
    spark: SparkSession,
    name: str,
    arg_types: Mapping[str, str],
    return_type: str,
    body: str,
) -> None:
    """Register a SQL expression as a temporary function. Spark inlines it at each call site."""
    signature = ", ".join(
        f"{arg_name} {data_type}" for arg_name, data_type in arg_types.items()
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({signature}) RETURNS {return_type} RETURN {body}"
    )


def register_python_udf(
    spark: SparkSession,
    name: str,
    arg_types: Mapping[str, str],
    return_type: str,
    handler: Callable,
) -> None:
    """Register a scalar Python UDF.

    Values are cast to the declared argument types and sent to ``handler`` in Arrow batches.
    Spark evaluates it for every row of a projection, even inside ``CASE``, so filter out rows it
    cannot handle first. DataFrames created before a UDF is replaced keep the old definition.
    """
    handler_name = f"{name}_handler"
    spark.udf.register(handler_name, udf(handler, return_type, useArrow=True))
    register_sql_function(
        spark, name, arg_types, return_type, f"{handler_name}({', '.join(arg_types)})"
    )
