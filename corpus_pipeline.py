"""Convert raw documents to token ids: language ID, exact and near deduplication, mixing and BPE.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so
losing an executor recomputes at most one stage. Every stage passes extra columns through, accepts
nulls and duplicate rows, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallylake.llm import bpe, exact_dedup, languages, mixing, near_dedup
from tallylake.llm.corpus import filter_kept_documents, read_documents, sanitise_text
from tallylake.llm.offsets import with_written_order
from tallylake.llm.scratch import saved
from tallylake.session import build_session


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match one of the languages learned from the labelled documents.

    Drops texts that are null, contain no letters, or score below 0.3. If there are no labels to
    train on, only texts without letters are dropped.
    """
    model = languages.fit_languages(docs)
    if not model.languages:
        return docs.filter(sanitise_text().rlike(r"\p{L}"))
    return languages.filter_by_language(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, ignoring ASCII case and keeping the row with the largest id."""
    return filter_kept_documents(docs, exact_dedup.find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return filter_kept_documents(docs, near_dedup.find_near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, in curriculum order.

    A null source is treated as its own source. Texts without words are dropped.
    """
    return mixing.mix_sources(docs, mixing.build_round_robin_schedule(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and their count, ``n_tokens``.

    ``round_trips`` is true if the ids decode back to the text. ``position`` numbers the rows in
    the order the previous stage wrote them.
    """
    encoded = bpe.encode_and_decode(with_written_order(docs, "position"), bpe.Codec())
    checks = {
        "n_tokens": size("ids").cast("bigint"),
        "round_trips": encoded.decoded == sanitise_text(),
    }
    return encoded.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, mix and tokenize the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
