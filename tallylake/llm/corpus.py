"""Input table readers and the document conventions shared by all operators.

A document has a ``doc_id`` and a ``text``. Ids should be unique, but duplicates are tolerated: a
row is identified by the composite key of its id and a 64-bit checksum of its text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tallylake.sources.tables import table_path

IDENTITY_COLUMNS = ("doc_id", "checksum")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: ``conv_id, turn, role, text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def identity() -> list[Column]:
    """Return expressions for ``IDENTITY_COLUMNS``, the join key between decisions and documents."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("checksum"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    how: str,
    also_by: Sequence[str] = (),
    once: bool = False,
) -> DataFrame:
    """Join ``decisions`` to ``docs`` on the identity columns and ``also_by``.

    Non-key columns of ``decisions`` overwrite columns of the same name. With ``once``, ``docs`` is
    first deduplicated on the join key.
    """
    join_keys = [*IDENTITY_COLUMNS, *also_by]
    value_cols = [name for name in decisions.columns if name not in join_keys]
    key_col, row_num_col, decision_col = (
        unique_column_name(docs, name) for name in ("key", "copy", "decided")
    )
    # Matching key types avoid a cast in the join, so it can reuse the window's shuffle.
    key_type = decisions.select(*join_keys).schema.simpleString()
    keyed = docs.withColumn(key_col, struct(*identity(), *also_by).cast(key_type))
    if once:
        numbered = keyed.withColumn(
            row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        )
        keyed = numbered.filter(col(row_num_col) == 1).drop(row_num_col)
    packed = decisions.select(
        struct(*join_keys).cast(key_type), struct(*value_cols)
    ).toDF(key_col, decision_col)
    joined = keyed.join(packed, key_col, how)
    return joined.withColumns(
        {name: col(decision_col)[name] for name in value_cols}
    ).drop(key_col, decision_col)


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, deduplicated by id and checksum."""
    return join_decisions(
        docs, decisions.filter("kept").select(*IDENTITY_COLUMNS), "inner", once=True
    )


def is_sampled(fraction: Column | float) -> Column:
    """Return a deterministic predicate matching about ``fraction`` of documents, whatever their ids."""
    return pmod(xxhash64("doc_id", "text"), lit(1 << 52)) < lit(fraction) * float(
        1 << 52
    )
