"""Test readers and the shared checkpoint directory, without a live Kafka broker or database."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest

from tallylake import session
from tallylake.sources import databases, store, topics
from tallylake.sources.files import JSON_LINES, read_files
from tallylake.sources.tables import literal_table, read_source
from tests.support import NOON, after, collect_sorted_rows


@pytest.fixture
def own_spark(spark):
    """Return an isolated session whose configuration a test can safely modify."""
    return session.configure(spark.newSession())


def test_json_timestamps_are_normalized_to_utc(spark, tmp_path):
    timestamps = ["2026-09-16T03:00:00Z", "2026-09-16T12:00:00.5+09:00"]
    (tmp_path / "times.jsonl").write_text(
        "\n".join(f'{{"at":"{ts}"}}' for ts in timestamps)
    )
    df = read_files(spark, str(tmp_path), "at timestamp_ntz", JSON_LINES)
    assert collect_sorted_rows(df) == [(NOON,), (after(milliseconds=500),)]


def test_exactly_one_concurrent_create_succeeds(spark, tmp_path):
    target = tmp_path / "first"
    texts = [str(n) for n in range(16)]
    with ThreadPoolExecutor(len(texts)) as pool:
        created = list(
            pool.map(
                lambda text: store.create_if_absent(spark, str(target), text), texts
            )
        )
    assert created.count(True) == 1
    assert store.read_text(spark, str(target)) == texts[created.index(True)]
    assert len(list(tmp_path.rglob("*"))) == 2


def test_capping_shuffle_partitions_preserves_other_settings(own_spark):
    own_spark.conf.set("spark.tallylake.rowsPerSlice", "5")
    # Simulate a second builder applying application-level settings to a running session.
    own_spark._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    capped_spark = session.with_max_shuffle_partitions(own_spark, 1)
    assert capped_spark.conf.get("spark.tallylake.rowsPerSlice") == "5"
    assert (
        session.get_shuffle_partitions(capped_spark)
        == 1
        < session.get_shuffle_partitions(own_spark)
    )


class TestSharedFolder:
    @staticmethod
    def cluster_session(checkpoint_dir):
        spark = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
        spark.sparkContext.master = "yarn"
        spark.sparkContext.getCheckpointDir.return_value = None
        return spark

    def test_uses_configured_checkpoint_dir(self):
        spark = self.cluster_session("hdfs:///shared")
        session.get_shared_folder(spark)
        spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")

    @pytest.mark.parametrize(
        "current, is_kept", [("hdfs:/shared/1", True), ("hdfs:/old/1", False)]
    )
    def test_reuses_existing_dir_only_if_under_configured_dir(
        self, monkeypatch, current, is_kept
    ):
        monkeypatch.setattr(store, "qualified", lambda _, location: location)
        spark = self.cluster_session("hdfs:/shared")
        spark.sparkContext.getCheckpointDir.return_value = current
        session.get_shared_folder(spark)
        assert spark.sparkContext.setCheckpointDir.called != is_kept

    def test_raises_on_cluster_without_checkpoint_dir(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.get_shared_folder(self.cluster_session(None))


class TestTopics:
    def test_parses_brokers_and_topic_from_location(self, own_spark):
        own_spark.conf.set("spark.tallylake.kafka.security.protocol", "SSL")
        assert topics.topic_options(
            own_spark, "kafka://a:1,b:2/orders.v1", "subscribe"
        ) == {
            "kafka.bootstrap.servers": "a:1,b:2",
            "kafka.security.protocol": "SSL",
            "subscribe": "orders.v1",
        }
        with pytest.raises(ValueError, match="topic"):
            topics.topic_options(own_spark, "kafka://a:1", "subscribe")

    def test_decodes_json_values_and_skips_tombstones(self, spark):
        values = [
            (b'{"id":1,"at":"2026-09-16T03:00:00Z","extra":2}',),
            (b'{"id":2}',),
            (None,),
        ]
        messages_df = literal_table(spark, values, "value binary")
        decoded_df = topics.decode(messages_df, "id bigint, at timestamp_ntz")
        assert collect_sorted_rows(decoded_df) == [(1, NOON), (2, None)]


class TestDatabases:
    def test_parses_url_and_table_from_location(self, own_spark):
        own_spark.conf.set("spark.tallylake.jdbc.numPartitions", "3")
        options = databases.connection_options(
            own_spark, "jdbc:mysql://db/shop?a=b#shop.orders"
        )
        expected = dict(
            url="jdbc:mysql://db/shop?a=b", dbtable="shop.orders", numPartitions="3"
        )
        assert expected.items() <= options.items()

    def test_partitions_jdbc_read_by_key_bounds(self, spark, monkeypatch):
        mock_spark = Mock()
        mock_options = mock_spark.read.format.return_value.options
        mock_options.return_value.load.side_effect = [
            literal_table(spark, [(3, 9)], "low int, high int"),
            literal_table(spark, [("x", 3)], "unwanted string, id int"),
        ]
        monkeypatch.setattr(databases, "configure", lambda _: mock_spark)
        df = read_source(spark, "jdbc:mysql://db/shop#orders", "id bigint")
        assert df.dtypes == [("id", "bigint")]
        expected = dict(
            dbtable="orders", partitionColumn="id", lowerBound=3, upperBound=9
        )
        assert expected.items() <= mock_options.call_args.kwargs.items()

    @pytest.mark.parametrize(
        "location", ["jdbc:mysql://db/shop", "jdbc:mysql://db/shop#a; b"]
    )
    def test_rejects_missing_or_invalid_table_name(self, spark, location):
        with pytest.raises(ValueError, match="table"):
            databases.connection_options(spark, location)
