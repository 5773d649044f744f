"""Scheduler entry points for the operators. Parquet tables are passed by path."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.llm import (
    bpe,
    chat,
    exact_dedup,
    fingerprints,
    languages,
    mixing,
    near_dedup,
    secret_scan,
    shards,
    substring_dedup,
)


def format_chats(
    spark: SparkSession, log: str, trained_role: str = "assistant"
) -> DataFrame:
    """Render training texts with loss masks from a chat event log or a table of completed turns."""
    log_df = spark.read.parquet(log)
    events = log_df if "kind" in log_df.columns else chat.turns_to_events(log_df)
    return chat.render(chat.replay_events(events), trained_role=trained_role)


def compare_snapshots(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Return the paragraphs removed from or added to documents between two snapshots."""
    trees = (
        fingerprints.fingerprint(spark.read.parquet(path)) for path in (before, after)
    )
    return fingerprints.locate_edits(*trees)


def index_documents(
    spark: SparkSession, documents: str, index: str, earlier: str | None = None
) -> DataFrame:
    """Build a deduplication index keeping the smallest id per text, extending ``earlier`` if given."""
    docs = spark.read.parquet(documents)
    return exact_dedup.index_texts(docs, index, earlier, keep_largest=False)


def build_curriculum(
    spark: SparkSession,
    documents: str,
    schedule: str,
    budget: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Repeat and order documents according to a ``source, progress, weight`` schedule table."""
    tables = map(spark.read.parquet, (documents, schedule))
    return mixing.mix_sources(*tables, "position", budget=budget, max_epochs=max_epochs)


def shard_documents(
    spark: SparkSession,
    documents: str,
    folder: str,
    vocabulary: str | None = None,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    seed: int = 0,
) -> shards.ShardLayout:
    """Write the documents as token shards in training order, or resume an interrupted run."""
    docs = spark.read.parquet(documents)
    codec = bpe.Codec(vocabulary)
    return shards.write_shards(
        docs, folder, codec, sequence_length, sequences_per_shard, seed
    )


COMMANDS = (
    format_chats,
    compare_snapshots,
    index_documents,
    build_curriculum,
    shard_documents,
    languages.language_predictions,
    secret_scan.secret_findings,
    exact_dedup.exact_duplicates,
    near_dedup.near_duplicates,
    substring_dedup.repeated_substrings,
    mixing.source_mix,
    bpe.bpe_round_trip,
)
