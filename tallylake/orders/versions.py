"""Order versions: the common schema for snapshot rows, polled rows and CDC events.

Extracts are append-only. The current version of each order is resolved at read time.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallylake.functions.columns import or_false
from tallylake.operators.picks import last_per_key
from tallylake.sources import schemas
from tallylake.sources.tables import read_table

ORDER_COLUMNS = ("order_id", "user_id", "status", "amount", "created_at", "updated_at")
VERSION_SCHEMA = f"{schemas.ORDER}, deleted boolean, change_seq bigint"

# A delete carries the old row's updated_at, so ordering by timestamp alone would tie the two.
# change_seq (the log position) breaks the tie; rows from a dump have none and sort as older.
RECENCY_COLUMNS = ("updated_at", "change_seq")

PAID = "PAID"
CANCELED = "CANCELED"


def is_delete() -> Column:
    return col("op") == "DELETE"


def is_paid() -> Column:
    return (col("status") == PAID) & ~col("deleted")


def union_versions(*extracts: DataFrame) -> DataFrame:
    """Align extracts of any kind to the version schema and union them by column name."""
    optional_columns = {"op": "string", "deleted": "boolean", "change_seq": "bigint"}

    def align_schema(df: DataFrame) -> DataFrame:
        missing = {
            n: lit(None).cast(t)
            for n, t in optional_columns.items()
            if n not in df.columns
        }
        deleted = or_false(coalesce("deleted", is_delete())).alias("deleted")
        return df.withColumns(missing).select(*ORDER_COLUMNS, deleted, "change_seq")

    return reduce(DataFrame.unionByName, map(align_schema, extracts))


def get_latest_versions(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest version of each order, including deletes."""
    return last_per_key(versions, ["order_id"], RECENCY_COLUMNS, **aggregates)


def get_live_orders(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order, excluding deleted orders."""
    return get_latest_versions(versions).filter(~col("deleted"))


def read_snapshot_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = read_table(spark, data_dir, "order_snapshot")
    return snapshot, read_table(spark, data_dir, "order_changes")
