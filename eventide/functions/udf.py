"""User-defined functions: registration of parameterised SQL functions and
a mergeable user aggregate.

``register_hash_function`` registers a SQL function whose body is a Spark
expression, so calls from SQL are inlined by Catalyst and run in the JVM
with no Python round trip; the factor is fixed at registration, as a
parameterised function object would be.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from eventide.functions.hashing import java_string_hash_sql


def register_hash_function(spark: SparkSession, name: str = "hash_code", factor: int = 10) -> str:
    """Register ``name(s STRING) -> INT``: the 32-bit string hash of ``s`` times ``factor``."""
    body = java_string_hash_sql("s", factor)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {body}")
    return name


def ship_by_value() -> None:
    """Serialize this package's functions by value inside Python UDFs.

    Executors then run user functions and state handlers defined here even
    where the package is not installed on them (for example when the job is
    submitted from a notebook).  Installing the package on the cluster or
    shipping it with ``--py-files`` works as well.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["eventide"])
