"""Read operational database tables, addressed as ``<JDBC URL>#<table>``.

    jdbc:mysql://replica:3306/shop?useCursorFetch=true#orders

Spark needs the database's JDBC driver JAR. Settings named ``spark.tallylake.jdbc.<option>`` are
passed to the JDBC reader; use them for ``user``, ``password`` and ``numPartitions``.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallylake.session import configure, get_settings_with_prefix

# Limit connections by default because the database also serves the shop's production traffic.
_DEFAULT_JDBC_OPTIONS = {
    "numPartitions": "8",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}


def is_database(location: str) -> bool:
    return location.startswith("jdbc:")


def connection_options(spark: SparkSession, location: str) -> dict[str, str]:
    url, _, table = location.rpartition("#")
    if not re.fullmatch(r"\w+(\.\w+)?", table):
        raise ValueError("a database location must end in #<table>")
    session_options = get_settings_with_prefix(spark, "spark.tallylake.jdbc.")
    return {**_DEFAULT_JDBC_OPTIONS, **session_options, "url": url, "dbtable": table}


def read_database(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the table in parallel, range-partitioned on the schema's first column (its numeric key).

    Filters on the result, such as a polling watermark, are pushed down to the database.
    """
    options = connection_options(spark, location)
    spark_schema = StructType.fromDDL(schema)
    key = spark_schema.names[0]

    def load_jdbc(**overrides: str | int) -> DataFrame:
        return (
            configure(spark).read.format("jdbc").options(**options | overrides).load()
        )

    bounds_query = (
        f"(SELECT min({key}) AS low, max({key}) AS high FROM {options['dbtable']}) ends"
    )
    min_key, max_key = load_jdbc(dbtable=bounds_query).first()
    df = load_jdbc(
        partitionColumn=key, lowerBound=int(min_key or 0), upperBound=int(max_key or 0)
    )
    return df.select(*(col(field.name).cast(field.dataType) for field in spark_schema))
