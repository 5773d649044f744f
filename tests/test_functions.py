import json
from datetime import date, datetime, timedelta, timezone

from tallylake.functions import clock, text
from tallylake.sources.tables import literal_table


def make_text_df(spark, values):
    return literal_table(spark, [(value,) for value in values], "text string")


def test_timestamp_lit_converts_timezone_aware_datetime_to_utc(spark):
    local_time = datetime(2026, 9, 17, tzinfo=timezone(timedelta(hours=9)))
    assert spark.range(1).select(clock.timestamp_lit(local_time)).first()[
        0
    ] == datetime(2026, 9, 16, 15)
