import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, repeat

from tallylake.llm.scratch import saved, write_table


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    texts = spark.range(300, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("text")
    )
    batches = saved(
        texts.mapInArrow(measure_batches, "rows long, size long"), "batches"
    ).collect()
    assert sum(batch.rows for batch in batches) == 300
    assert max(batch.size for batch in batches) < 5 << 20


def test_write_restores_spark_config_on_failure(spark, tmp_path):
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
