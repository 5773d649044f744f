import gzip
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from tallylake import jobs
from tallylake.functions.clock import timestamp_lit
from tallylake.lake import compaction, costs, days, drift, layouts, refine, summary
from tallylake.orders.revenue import viewer_revenue
from tallylake.plans.scans import get_scan_metrics
from tallylake.sources import store
from tallylake.sources.footers import list_files, read_footers
from tallylake.sources.lakes import MissingDayPartitionError
from tallylake.sources.tables import literal_table, read_table
from tests.support import (
    DAY,
    NOON,
    Feed,
    after,
    list_data_files,
    collect_sorted_rows,
    run_sql,
    table,
)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def write_lake_file(lake, offset: int, name: str, **columns) -> None:
    folder = lake / f"dt={day(offset)}"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def read_data_file_bytes(folder) -> dict:
    return {file: file.read_bytes() for file in list_data_files(folder)}


class TestRefining:
    def test_rerun_overwrites_lake_without_modifying_raw_files(self, spark, tmp_path):
        raw = tmp_path / "raw"
        refined = str(tmp_path / "refined")
        events = table(spark, "lake_events", {}, dict(received_at=after(hours=12)))
        refine.land_raw(events, str(raw))
        # Synthetic input: a line with a millisecond timestamp and a truncated line.
        (raw / f"dt={DAY}" / "late.jsonl").write_text(
            '{"event_id":"x","received_at":"2026-09-16T03:00:00.120Z"}\n\n{"event_id":"y","rec'
        )
        original_files = read_data_file_bytes(raw)
        assert [refine.refine(spark, str(raw), refined) for _ in range(2)] == [
            (3, 1)
        ] * 2
        assert collect_sorted_rows(
            refine.read_refined(spark, refined), "received_at", "dt_kst"
        ) == [
            (NOON, DAY),
            (after(milliseconds=120), DAY),
            (after(hours=12), day(1)),
        ]
        assert read_data_file_bytes(raw) == original_files

    def test_counts_lines_when_all_are_invalid(self, spark, tmp_path):
        raw = tmp_path / "raw"
        raw.mkdir()
        # Synthetic input: a line with no timestamp, a blank line and a truncated line.
        (raw / "broken.jsonl").write_text('{"event_id":"x"}\n\n{"event_id":"y","rec')
        assert refine.refine(spark, str(raw), str(tmp_path / "refined")) == (0, 2)

    def test_event_name_filter_skips_most_rows_in_partition(self, spark, tmp_path):
        raw = str(tmp_path / "raw")
        refined = str(tmp_path / "refined")
        name = when(col("id") % 100 == 0, "purchase").otherwise("page_view")
        columns = {"name": name, "received_at": timestamp_lit(NOON), "dt": lit(DAY)}
        refine.land_raw(spark.range(100_000, numPartitions=1).withColumns(columns), raw)
        refine.refine(spark, raw, refined)
        purchases = refine.read_refined(spark, refined).filter(
            col("name") == "purchase"
        )
        assert len(purchases.collect()) == 1000
        assert get_scan_metrics(purchases)[0].rows <= 25_000

    def test_rejects_output_path_containing_raw_input(self, spark, tmp_path):
        with pytest.raises(ValueError, match="overlaps"):
            refine.refine(spark, str(tmp_path / "raw"), str(tmp_path))


class TestChaining:
    def test_all_jobs_read_refined_lake(self, spark, tmp_path):
        raw, lake, summary_path = (
            str(tmp_path / name) for name in ("raw", "lake", "summary")
        )
        view = dict(name="checkout_view", user_id="u-1")
        refine.land_raw(
            table(spark, "lake_events", view, dict(received_at=after(days=1))), raw
        )
        refine.refine(spark, raw, lake)
        late_events = table(spark, "lake_events", view).drop("dt").coalesce(1)
        late_events.write.parquet(f"{lake}/dt_kst={DAY}", "append")

        assert summary.build_summary(spark, lake, summary_path) == 2
        assert (
            summary.look_up_summary(spark, summary_path, DAY, "checkout_view")
            .first()
            .events
            == 2
        )
        orders_path = Feed(tmp_path, "order_snapshot").add(dict(order_id=1)).path
        revenue = viewer_revenue(spark, lake, [orders_path])
        assert collect_sorted_rows(revenue, "dt", "amount") == [
            (DAY, 1000),
            (day(1), 0),
        ]
        scan = jobs.measure_scan(spark, lake, DAY, ["name"]).first()
        assert scan.files_read == 2 and scan.scanned_bytes > 0
        totals = drift.totals_across_types(spark, lake, "amount")
        assert collect_sorted_rows(totals, "dt") == [(DAY,), (day(1),)]
        report = compaction.compact_and_report(spark, lake, day(1))
        assert collect_sorted_rows(report, "dt", "events", "files_after") == [
            (DAY, 2, 1),
            (day(1), 1, 1),
        ]

    def test_rejects_lake_without_day_partition_column(self, spark, tmp_path):
        lake = str(tmp_path / "lake")
        table(spark, "lake_events", {}).drop("dt").write.parquet(lake)
        with pytest.raises(PySparkException, match="no day key"):
            summary.build_summary(spark, lake, str(tmp_path / "summary"))
        with pytest.raises(MissingDayPartitionError):
            compaction.compact_finished_days(spark, lake, DAY)
        with pytest.raises(MissingDayPartitionError):
            jobs.measure_scan(spark, lake, DAY, ["name"])


class TestDays:
    @pytest.fixture(scope="class")
    @staticmethod
    def lake(spark, tmp_path_factory):
        on_time = [dict(dt=day(n), received_at=after(days=n)) for n in range(-3, 4)]
        mispartitioned = [
            dict(dt=day(-1)),
            dict(dt=day(3)),
            *[dict(received_at=after(days=1))] * 4,
        ]
        events = table(spark, "lake_events", *on_time, *mispartitioned)
        return refine.write_partitioned_by_day(
            events, str(tmp_path_factory.mktemp("days") / "lake")
        )

    def test_day_filters_report_expected_counts_and_scan_metrics(self, lake):
        assert collect_sorted_rows(days.compare_day_filters(lake, DAY)) == [
            ("both_narrow", 1, 1, 1),
            ("both_wide", 2, 3, 3),
            ("partition_eq", 5, 1, 1),
            ("partition_range", 5, 1, 1),
            ("partition_wrapped", 5, 1, 1),
            ("timestamp_cast", 3, 7, 7),
            ("timestamp_only", 3, 7, 7),
        ]

    def test_read_business_day_prunes_partitions_and_columns(self, lake):
        events = days.read_business_day(lake, DAY, ["name"], offset_hours=-5)
        assert len(events.collect()) == 5
        (scan,) = get_scan_metrics(events)
        assert (scan.pruned, scan.folders, scan.columns) == (
            True,
            3,
            ("name", "received_at"),
        )

    def test_single_utc_partition_misses_early_local_hours(self, spark):
        local_times = [
            datetime(2026, 3, 2, *time) for time in ((0, 30), (9, 0), (15, 0), (23, 30))
        ]
        utc_rows = (
            dict(received_at=local_time - timedelta(hours=9))
            for local_time in local_times
        )
        events = table(spark, "lake_events", *utc_rows)
        assert collect_sorted_rows(days.compute_utc_partition_loss(events)) == [
            (date(2026, 3, 2), 3, 4, 1, 0.25)
        ]


class TestCosts:
    def test_layouts_return_same_result_with_different_scan_bytes(
        self, spark, odd_dir, tmp_path
    ):
        events = read_table(spark, odd_dir, "lake_events")
        layouts.write_layout(
            events.limit(5), str(tmp_path / "json_flat"), layouts.LAYOUTS[0]
        )
        results = {
            r.layout: r
            for r in layouts.compare_layouts(events, str(tmp_path), DAY).collect()
        }
        sql = """
            SELECT count(*) AS total_rows, count(*) FILTER (name = 'checkout_view'
                AND CAST(received_at + INTERVAL 9 HOUR AS DATE) = '2026-09-16') AS checkout_views
            FROM lake_events
        """
        (expected,) = run_sql(sql, odd_dir).to_pylist()
        for name, row in results.items():
            assert expected.items() <= row.asDict().items()
            assert row.stored_bytes == sum(
                map(len, read_data_file_bytes(tmp_path / name).values())
            )
        scanned = {name: row.scanned_bytes for name, row in results.items()}
        assert scanned["json_flat"] == results["json_flat"].stored_bytes
        assert (
            0
            < scanned["parquet_dated"]
            < scanned["parquet_flat"]
            < scanned["json_flat"]
        )
        assert scanned["parquet_dated"] < scanned["json_dated"] < scanned["json_flat"]

    def test_gzip_json_layouts_store_same_lines_in_fewer_bytes(
        self, spark, odd_dir, tmp_path
    ):
        events = read_table(spark, odd_dir, "lake_events")
        layouts.compare_layouts(events, str(tmp_path), DAY)
        for layout in layouts.LAYOUTS[:2]:
            compressed = b"".join(read_data_file_bytes(tmp_path / layout.name).values())
            lines = gzip.decompress(compressed).splitlines()
            folder = tmp_path / "plain" / layout.name
            layouts.write_layout(events, str(folder), layout, json_codec="none")
            uncompressed = b"".join(read_data_file_bytes(folder).values())
            assert (
                sorted(lines) == sorted(uncompressed.splitlines())
                and len(lines) == events.count()
            )
            assert len(compressed) < len(uncompressed) / 4

    def test_more_files_cost_more_bytes_for_same_result(self, spark, tmp_path):
        events = table(
            spark, "lake_events", *[{}] * 90, *[dict(name="checkout_view")] * 10
        )
        result = layouts.compare_file_counts(events.drop("dt"), str(tmp_path), [1, 6])
        (*one_file_stats, one_file_bytes), (*six_file_stats, six_file_bytes) = (
            collect_sorted_rows(result)
        )
        assert (one_file_stats, six_file_stats) == ([1, 100, 10, 1], [6, 100, 10, 6])
        assert 0 < one_file_bytes < six_file_bytes

    def test_smaller_files_cost_more_bytes_and_each_task_writes_separate_files(
        self, spark, tmp_path
    ):
        events = spark.range(120, numPartitions=4).select(
            lit("checkout_view").alias("name")
        )
        result = layouts.compare_file_sizes(events, str(tmp_path), [10, 1000])
        (*small_file_stats, small_file_bytes), (*large_file_stats, large_file_bytes) = (
            collect_sorted_rows(result)
        )
        assert (small_file_stats, large_file_stats) == (
            [10, 120, 120, 12],
            [1000, 120, 120, 4],
        )
        assert small_file_bytes > large_file_bytes > 0

    def test_each_timed_run_reads_files_from_its_layout(self, spark, tmp_path):
        views = (
            dict(name="checkout_view", received_at=after(days=n)) for n in (0, 0, 1, 2)
        )
        events = table(spark, "lake_events", *views)
        runs = layouts.time_layouts(events, str(tmp_path), DAY).collect()
        assert sorted(run.run_no for run in runs) == sorted([1, 2, 3] * 4)
        for run in runs:
            assert (
                0
                < run.best_ms
                == min(r.elapsed_ms for r in runs if r.layout == run.layout)
            )
            assert run.checkout_views == 2
            assert run.files_stored == len(list_data_files(tmp_path / run.layout))
            assert (run.files_read < run.files_stored) == run.layout.endswith("dated")

    def test_timed_layouts_use_compression_and_concurrent_writers(
        self, spark, tmp_path, monkeypatch
    ):
        conf_key = "spark.sql.maxConcurrentOutputFileWriters"
        writer_limits = []
        original_limit = spark.conf.get(conf_key)
        replace_files = layouts.replace_files

        def spy_replace_files(*args, **kwargs) -> int:
            writer_limits.append(int(spark.conf.get(conf_key)))
            return replace_files(*args, **kwargs)

        monkeypatch.setattr(layouts, "replace_files", spy_replace_files)
        # One task writes more day partitions than the concurrent writer limit and sees each twice.
        views = (
            dict(name="checkout_view", received_at=after(days=n % 70))
            for n in range(140)
        )
        events = table(spark, "lake_events", *views).coalesce(1)
        runs = layouts.time_layouts(events, str(tmp_path), DAY)
        assert collect_sorted_rows(runs, "checkout_views") == [(2,)] * 12
        assert len(writer_limits) == 4 and all(
            1 < limit < 70 for limit in writer_limits
        )
        assert spark.conf.get(conf_key) == original_limit
        for layout, suffix in zip(
            layouts.LAYOUTS, [".gz"] * 2 + [".parquet"] * 2, strict=True
        ):
            assert {
                file.suffix for file in list_data_files(tmp_path / layout.name)
            } == {suffix}
            assert layout.read(spark, str(tmp_path / layout.name)).count() == 140

    def test_projection_scan_bytes_equal_sum_of_column_chunk_sizes(
        self, spark, tmp_path
    ):
        lake = tmp_path / "a lake"
        write_lake_file(
            lake, 0, "part", wide=[str(n) * 9 for n in range(500)], narrow=[1] * 500
        )
        row_group = pq.read_metadata(list_data_files(lake)[0]).row_group(0)
        wide_bytes, narrow_bytes = (
            row_group.column(n).total_compressed_size for n in range(2)
        )
        projections = {
            "both": ["wide", "narrow"],
            "key": ["dt"],
            "none": [],
            "one": ["narrow"],
        }
        result = costs.compute_projection_costs(
            read_footers(spark, str(lake)), projections
        )
        assert collect_sorted_rows(result, "projection", "scanned_bytes") == [
            ("both", wide_bytes + narrow_bytes),
            ("key", 0),
            ("none", 0),
            ("one", narrow_bytes),
        ]

    def test_count_reads_under_ten_percent_of_full_scan_bytes(self, spark, sample_dir):
        result = costs.projection_scan_bytes(spark, sample_dir)
        share = dict(collect_sorted_rows(result, "projection", "share_of_all_columns"))
        assert 0 < share["count"] < 0.1 and share["count"] < share["three_columns"] < 1
        assert share["all_columns"] == 1

    def test_summary_breaks_even_when_savings_cover_build_cost(self, spark):
        schema = "direct_bytes bigint, build_bytes bigint, lookup_bytes bigint"
        columns = ["queries", "bytes_with_summary", "paid_off", "break_even_queries"]
        with_savings = costs.break_even(
            literal_table(spark, [(100, 950, 10)], schema), [10]
        )
        assert collect_sorted_rows(with_savings, *columns) == [
            (10, 1050, False, 11),
            (11, 1060, True, 11),
        ]
        without_savings = costs.break_even(
            literal_table(spark, [(10, 950, 10)], schema), [10]
        )
        assert collect_sorted_rows(without_savings, *columns) == [
            (10, 1050, False, None)
        ]

    def test_inventory_reports_file_count_and_bytes_per_folder(self, spark, tmp_path):
        (tmp_path / "a").mkdir()
        (tmp_path / "a" / "x.jsonl").write_text("12345")
        (tmp_path / "y.csv").write_text("123")
        inventory = costs.build_folder_inventory(list_files(spark, str(tmp_path)))
        assert collect_sorted_rows(inventory, "prefix", "files", "total_bytes")[
            -2:
        ] == [
            (f"file:{tmp_path}/", 2, 8),
            (f"file:{tmp_path}/a/", 1, 5),
        ]


class TestSummary:
    def test_refresh_rewrites_only_affected_days_and_is_idempotent(
        self, spark, tmp_path
    ):
        initial_rows = [dict(amount=5), dict(name="search"), dict(dt=day(-1), amount=1)]
        late_events = table(spark, "lake_events", dict(amount=2), dict(dt=day(1)))
        summary_table = summary.summary_table(spark, str(tmp_path))
        summary.rebuild_summary(
            summary_table, table(spark, "lake_events", dict(name="replaced"))
        )
        summary.rebuild_summary(
            summary_table, table(spark, "lake_events", *initial_rows)
        )
        assert summary.refresh_summary(summary_table, late_events, 1) == 3
        assert (
            summary.refresh_summary(
                summary.summary_table(spark, str(tmp_path)), late_events, 1
            )
            == 0
        )
        assert collect_sorted_rows(summary_table.read()) == [
            (day(-1), "page_view", 1, 1, 0, 0),
            (DAY, "page_view", 2, 7, 1, 1),
            (DAY, "search", 1, None, 0, 1),
            (day(1), "page_view", 1, None, 1, 1),
        ]
        report = summary.build_refresh_report(summary_table.read(), 1)
        assert [row[-1] for row in collect_sorted_rows(report)] == [
            False,
            True,
            True,
            True,
        ]
        assert (
            summary.look_up_event_count(summary_table.read(), DAY, "page_view")
            .first()
            .events
            == 2
        )
        assert (
            summary.look_up_event_count(summary_table.read(), DAY, "Page_view")
            .first()
            .events
            == 0
        )

    def test_refresh_applies_out_of_order_and_reapplies_after_rebuild(
        self, spark, tmp_path
    ):
        summary_table = summary.summary_table(spark, str(tmp_path))
        event = table(spark, "lake_events", {})
        summary.rebuild_summary(summary_table, event)
        assert [
            summary.refresh_summary(summary_table, event, refresh_id)
            for refresh_id in (3, 2, 3)
        ] == [1, 1, 0]
        assert summary_table.read().first().events == 3
        summary.rebuild_summary(summary_table, event)
        assert summary.refresh_summary(summary_table, event, 2) == 1

    def test_lookup_reads_stored_summary_without_source_lake(self, spark, tmp_path):
        summary_table = summary.summary_table(spark, f"{tmp_path}/daily_summary")
        summary.rebuild_summary(
            summary_table, table(spark, "lake_events", {}, {}, dict(dt=day(1)))
        )
        result = summary.daily_summary_lookup(spark, str(tmp_path), DAY, "page_view")
        assert (
            result.collect() == [(DAY, "page_view", 2)]
            and get_scan_metrics(result)[0].files == 1
        )


class TestCompaction:
    @pytest.fixture
    def lake(self, tmp_path):
        for offset in (-2, -1, 0):
            for part in range(6):
                write_lake_file(
                    tmp_path,
                    offset,
                    f"part-{part}",
                    value=[None, 1, 1, *range(part, 40)],
                )
        write_lake_file(tmp_path, -1, "wider", value=[7], note=["kept"])
        return tmp_path

    @staticmethod
    def rows(spark, lake):
        return collect_sorted_rows(
            spark.read.schema("value bigint, note string, dt date").parquet(str(lake))
        )

    def test_compacts_finished_days_and_skips_current_day(self, spark, lake):
        rows = self.rows(spark, lake)
        current_day_files = read_data_file_bytes(lake / f"dt={DAY}")
        assert compaction.compact_finished_days(spark, str(lake), DAY) == [
            day(-2),
            day(-1),
        ]
        file_counts = compaction.count_files_per_day(spark, str(lake))
        assert collect_sorted_rows(file_counts, "dt", "files") == [
            (day(-2), 1),
            (day(-1), 1),
            (DAY, 6),
        ]
        assert (
            self.rows(spark, lake) == rows
            and read_data_file_bytes(lake / f"dt={DAY}") == current_day_files
        )
        assert compaction.compact_finished_days(spark, str(lake), DAY) == []

    def test_reports_event_and_file_counts_per_day(self, spark, tmp_path):
        for offset in (-1, 0):
            for part in "ab":
                write_lake_file(
                    tmp_path, offset, part, event_id=["twice", part], amount=[None, 2]
                )
        assert collect_sorted_rows(
            compaction.compact_and_report(spark, str(tmp_path), DAY)
        ) == [
            (day(-1), True, 4, 3, 4, 2, 1),
            (DAY, False, 4, 3, 4, 2, 2),
        ]

    def test_splits_large_partition_by_target_file_size(self, spark, lake):
        rows = self.rows(spark, lake)
        folder = lake / f"dt={day(-2)}"
        target_bytes = sum(map(len, read_data_file_bytes(folder).values())) // 3 + 1
        compaction.compact_finished_days(
            spark, str(lake), day(-1), target_bytes=target_bytes
        )
        assert len(list_data_files(folder)) == 3 and self.rows(spark, lake) == rows

    def test_preserves_column_types_per_partition(self, spark, lake):
        for part in "ab":
            write_lake_file(lake, -3, part, value=[part])
        assert compaction.compact_finished_days(spark, str(lake), day(-1)) == [
            day(-3),
            day(-2),
        ]
        (compacted_file,) = list_data_files(lake / f"dt={day(-3)}")
        assert sorted(pq.read_table(compacted_file)["value"].to_pylist()) == ["a", "b"]

    @pytest.mark.parametrize("moves_before_stop", [0, 1, 3])
    def test_rerun_recovers_from_interrupted_compaction(
        self, spark, lake, monkeypatch, moves_before_stop
    ):
        rows = self.rows(spark, lake)
        move = store.move
        allowed_moves = iter(range(moves_before_stop))

        def move_or_fail(*args):
            if next(allowed_moves, None) is None:
                raise OSError("stopped by the test")
            move(*args)

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(store, "move", move_or_fail)
            compaction.compact_finished_days(spark, str(lake), DAY)
        compaction.compact_finished_days(spark, str(lake), DAY)
        assert self.rows(spark, lake) == rows and len(list_data_files(lake)) == 8

    def test_preserves_file_written_during_compaction(self, spark, lake, monkeypatch):
        rows, move = self.rows(spark, lake), store.move

        def write_late_file_then_move(*args):
            write_lake_file(lake, -2, "late", value=[99])
            monkeypatch.undo()
            move(*args)

        monkeypatch.setattr(store, "move", write_late_file_then_move)
        assert compaction.compact_finished_days(spark, str(lake), DAY) == [day(-1)]
        assert self.rows(spark, lake) == [*rows, (99, None, day(-2))]


class TestDrift:
    @pytest.fixture
    def lake(self, tmp_path):
        lake = tmp_path / "a lake"
        write_lake_file(lake, 0, "old", duration_ms=[1, 2], amount=[10, None])
        write_lake_file(lake, 1, "renamed", dwell_ms=[6], amount=[20])
        write_lake_file(
            lake, 1, "retyped", dwell_ms=[7, None], amount=["30", str(2**60 + 1)]
        )
        return str(lake)

    def test_reports_schema_drift_with_row_counts(self, spark, lake):
        assert collect_sorted_rows(
            drift.find_drift(spark, lake, "duration_ms bigint, amount bigint")
        ) == [
            (day(1), "amount", "retyped", "bigint", "string", 2),
            (day(1), "duration_ms", "missing", "bigint", None, 3),
            (day(1), "dwell_ms", "unexpected", None, "bigint", 3),
        ]

    def test_only_aliased_reader_preserves_renamed_column_values(self, spark, lake):
        assert collect_sorted_rows(
            drift.compare_readers(spark, lake, "duration_ms", "dwell_ms")
        ) == [
            ("aliased", True, 5, 4, 4),
            ("by_name", True, 5, 2, 2),
            ("strict", False, None, None, None),
        ]

    def test_strict_reader_accepts_conforming_schema(self, spark, tmp_path):
        write_lake_file(tmp_path, 0, "part", duration_ms=[1], other=[2])
        df = drift.read_strictly(spark, str(tmp_path), "duration_ms bigint")
        assert collect_sorted_rows(df) == [(1, DAY)]

    def test_totals_handle_type_change_within_partition(self, spark, lake):
        assert collect_sorted_rows(
            drift.totals_across_types(spark, lake, "amount")
        ) == [
            (DAY, "bigint", 2, 1, 10),
            (day(1), "bigint", 1, 1, 20),
            (day(1), "string", 2, 2, 2**60 + 31),
        ]
