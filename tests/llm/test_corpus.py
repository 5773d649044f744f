import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallylake.llm import corpus
from tests.llm.support import documents
from tests.support import collect_sorted_rows

# Two synthetic texts with the same 32-bit hash.
COLLIDING_TEXTS = ("page 23482", "page 45853")


@pytest.mark.parametrize("doc_id", [None, 7])
def test_distinct_texts_with_same_id_get_separate_decisions(spark, doc_id):
    rows = [(doc_id, text) for text in COLLIDING_TEXTS]
    docs = documents(spark, rows)
    assert docs.select(F.hash("text")).distinct().count() == 1
    decisions = docs.select(*corpus.identity(), lit(True).alias("kept"))
    assert collect_sorted_rows(corpus.filter_kept_documents(docs, decisions)) == rows


@pytest.mark.parametrize("doc_id", [None, 7])
def test_sample_size_is_unaffected_by_null_or_duplicate_ids(spark, doc_id):
    docs = documents(spark, [(doc_id, f"page {number}") for number in range(5000)])
    assert docs.filter(corpus.is_sampled(0.1)).count() == pytest.approx(500, rel=0.15)
