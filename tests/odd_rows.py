"""Edge-case rows that satisfy the tables' data contracts but are easy to mishandle.

All data, including the malformed JSON and CSV text, is synthetic.
"""

import json
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallylake.defaults import FUNNEL_STEPS, LAST_DUMP_AT, NOW
from tests.support import NOON, after, make_arrow_table

ONE_MICROSECOND = timedelta(microseconds=1)
UUID = "0e567f81-4aaa-42e5-ad7a-8ce77922417f"
EDGE_CASE_TEXTS = ("", " ", "null", 'a"b\\c', "line\nbreak", "ü/😀:%+~*'()!", "￮", "😀")


def build_edge_case_table(sample_dir: str, table_name: str) -> pa.Table:
    sample = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    edge_cases = make_arrow_table(
        table_name, list(_ROW_GENERATORS[table_name](random.Random(table_name)))
    )
    return pa.concat_tables([sample, edge_cases])


def make_collector_event(**fields) -> str:
    defaults = dict(
        eventId="e", name="item_viewed", schemaVersion=1, payload={"itemId": 42}
    )
    return json.dumps(defaults | fields, ensure_ascii=False)


def make_gateway_event(**fields) -> str:
    defaults = dict(
        insertId=UUID, eventType="viewed", sourceApp="shop", schemaVersion=1
    )
    return json.dumps(
        defaults | {"occurredAt": "2026-09-16T03:00:00Z"} | fields, ensure_ascii=False
    )


def _boundary_timestamps(boundary: datetime) -> list[datetime]:
    return [boundary - ONE_MICROSECOND, boundary, boundary + ONE_MICROSECOND]


def _generate_lake_events(rng: random.Random) -> Iterator[dict]:
    for n in range(600):
        received_at = after(minutes=rng.randrange(90))
        yield dict(
            event_id=f"hot-user-{n}",
            name=rng.choice(FUNNEL_STEPS),
            user_id="u-hot",
            session_id=rng.choice(["s-hot", f"s-{n % 60}"]),
            occurred_at=rng.choice([None, after(minutes=rng.randrange(4))]),
            received_at=received_at,
            amount=rng.choice([None, -5, 2**40]),
        )
    for n, name in enumerate(
        name for name in reversed(FUNNEL_STEPS) for _ in range(40)
    ):
        yield dict(
            event_id=f"r-{n}",
            name=name,
            session_id="back",
            received_at=after(seconds=n),
        )
    timestamp = datetime(2026, 9, 5)
    for gap in [timedelta(days=1), timedelta(days=1) + ONE_MICROSECOND] * 2 + [
        timedelta(minutes=7)
    ] * 150:
        timestamp += gap
        yield from [dict(event_id="hot-id", name="purchase", received_at=timestamp)] * 2
    yield from [dict(event_id="copied", name="checkout_view", user_id="u-hot")] * 300
    boundaries = [
        LAST_DUMP_AT,
        datetime(2026, 9, 16, 1),
        datetime(2026, 9, 16, 1, 30),
        NOW,
    ]
    for n, timestamp in enumerate(
        ts for boundary in boundaries for ts in _boundary_timestamps(boundary)
    ):
        yield dict(
            event_id=f"edge-{n}",
            name="checkout_view",
            user_id="u-1",
            received_at=timestamp,
        )
    delays = [timedelta(minutes=-5), timedelta(minutes=5), timedelta(days=1)]
    event_times = [ts for delay in delays for ts in _boundary_timestamps(NOON - delay)]
    for n, event_time in enumerate(
        [*event_times, datetime(1, 1, 1), datetime(1582, 10, 10), datetime.max]
    ):
        yield dict(event_id=f"clock-{n}", occurred_at=event_time, dt=date(2026, 8, 1))
    for text in EDGE_CASE_TEXTS:
        string_fields = dict.fromkeys(
            ("event_id", "user_id", "device", "path", "session_id"), text
        )
        yield dict(string_fields, name=text, referrer=text, dt=date(2026, 9, 25))
        yield dict(
            event_id=f"tie{text}", name="checkout_view", user_id="u-tie", device=text
        )


def _generate_tool_events(rng: random.Random) -> Iterator[dict]:
    for _ in range(80):
        offset = timedelta(minutes=rng.randrange(1100))
        yield dict(
            event_id="hot-id",
            logged_at=datetime(2026, 9, 9) + 2 * ONE_MICROSECOND + offset,
        )
    for n, delay in enumerate(
        [
            -ONE_MICROSECOND,
            timedelta(minutes=10),
            timedelta(minutes=10) + ONE_MICROSECOND,
        ]
    ):
        yield dict(
            event_id=f"edge-{n}",
            logged_at=_boundary_timestamps(LAST_DUMP_AT)[n] + delay,
        )
    for text in EDGE_CASE_TEXTS:
        yield from [dict(event_id="only-here", name=text), dict(event_id=text)]


def _generate_collector_texts() -> Iterator[str | None]:
    valid = make_collector_event(eventId="whole")
    yield from [None, "", " ", "null", "7", '"text"', "[]", "{}", f"[{valid}]"]
    yield from [
        valid[:-1],
        valid + "}",
        valid + " x",
        valid + valid,
        f"{valid},{valid}",
    ]
    yield from [
        valid.replace('"', "'"),
        valid.replace("eventId", "eventid"),
        f" \t{valid}\r",
    ]
    for n, value in enumerate([None, "", " ", 7, True, ["x"], {"a": 1}]):
        yield make_collector_event(eventId=value)
        yield make_collector_event(eventId=f"name-{n}", name=value, occurredAt=value)
    for n, value in enumerate(
        [None, "2", 0, -1, 2.0, 2.5, 1e30, 2**31, 2**70, True, [1]]
    ):
        yield make_collector_event(eventId=f"version-{n}", schemaVersion=value)
    items = [
        [],
        [5, 5, 6],
        [5, "5", None, 5.5, [5], 2**63, -(2**63)],
        "5",
        {"0": 5},
        None,
    ]
    payloads = [
        None,
        5,
        "text",
        [{"itemId": 5}],
        {},
        {"a.b": 1.5, "A": [], "": None, "ü": {}},
    ]
    payloads += [{"itemId": value, "items": value} for value in items]
    for n, payload in enumerate(payloads):
        yield make_collector_event(eventId=f"old-{n}", payload=payload)
        yield make_collector_event(eventId=f"new-{n}", payload=payload, schemaVersion=2)
    times = [
        "2026-09-12T03:00:00Z",
        "2026-09-13T08:59:59.5+09:00",
        "2026-02-30T00:00:00Z",
        "",
        5,
    ]
    for n, value in enumerate([*times, "2026-09-12T03:00:00"]):
        yield make_collector_event(eventId=f"t-{n}", receivedAt=value, schemaVersion=9)
    yield make_collector_event(
        eventId="own", requestId="x", entryNo=[], status=1, reason={}, dt="?"
    )
    yield from (make_collector_event(eventId=text) for text in EDGE_CASE_TEXTS)


def _generate_gateway_texts() -> Iterator[str | None]:
    yield from [None, "", "{}", make_gateway_event()[:-1], make_gateway_event() + "]"]
    ids = [
        UUID.upper(),
        UUID + "\n",
        UUID.replace("-42", "-12"),
        UUID.replace("-ad", "-cd"),
        5,
    ]
    yield from (make_gateway_event(insertId=value) for value in ids)
    types = ["", "x" * 64, "x" * 65, "😀" * 32, "😀" * 32 + "x", "한" * 64, 5, None]
    yield from (make_gateway_event(eventType=value) for value in types)
    yield from (make_gateway_event(sourceApp=value) for value in ("", " ", 5))
    yield from (
        make_gateway_event(schemaVersion=value) for value in ("1", 0, 1.5, None)
    )
    times = ["03:05:00Z", "03:05:00.000001Z", "12:05:00+09:00", "03:00:00", "25:00:00Z"]
    for value in [
        *(f"2026-09-16T{time}" for time in times),
        "2026-02-30T00:00:00Z",
        5,
        None,
    ]:
        yield make_gateway_event(occurredAt=value)
        yield make_gateway_event(receivedAt=value)
    max_length = 32_768 - len(make_gateway_event(payload=""))
    for padding in (
        "x" * max_length,
        "x" * (max_length + 1),
        "😀" + "x" * (max_length - 1),
        "한" * max_length,
    ):
        yield make_gateway_event(payload=padding)


def _generate_ingest_requests(rng: random.Random) -> Iterator[dict]:
    requests = [dict(event_texts=list(_generate_collector_texts())) for _ in range(2)]
    requests.append(
        dict(event_texts=[json.dumps(json.loads(make_collector_event()), indent=1)])
    )
    for n, text in enumerate(_generate_gateway_texts()):
        requests += [
            dict(route=r, device_id=f"d{n}", event_texts=[text]) for r in _ROUTES[1:]
        ]
    requests += [
        dict(route=r, event_texts=texts) for r in _ROUTES for texts in (None, [])
    ]
    requests.append(dict(event_texts=[], received_at=datetime(2026, 1, 1)))
    for _ in range(150):
        requests.append(
            dict(
                route="gateway",
                device_id=rng.choice([None, "d-hot"]),
                user_agent=rng.choice([None, "Mozilla", "Mozilla", "a RoBoT"]),
                received_at=after(seconds=rng.randrange(0, 120, 10)),
                event_texts=rng.choices(
                    [make_gateway_event(), "{}"], k=rng.randrange(5)
                ),
            )
        )
    for _ in range(60):
        near_hour_boundary = after(minutes=59, seconds=rng.randrange(40, 80, 2))
        texts = ["1"] * rng.choice([1, 1, 250])
        requests.append(dict(received_at=near_hour_boundary, event_texts=texts))
    return (request | {"request_id": n} for n, request in enumerate(requests))


def _generate_landing_lines(rng: random.Random) -> Iterator[dict]:
    events = [text for text in _generate_collector_texts() if text is not None]
    order = "1,2,sku,3,4,PAID,2026-09-03T15:00:44Z"
    numbers = ["+1", "-0", "007", "1.0", " 1", "١", str(2**31), str(2**63), "-"]
    times = [
        "2026-02-30T00:00:00Z",
        "2026-09-03T15:00:44.5Z",
        "2026-09-03T15:00:44+00:00",
    ]
    orders = [order + suffix for suffix in ("", "\r", "\r\r", ",", " ")]
    orders += [f"i{order}", f"I{order}", ",,,,,", ",,,,,,", '1,2,"a,b",3,4,PAID,x']
    orders += [f"{n},{n},s,{n},{n},,{time}" for n in numbers for time in times]
    files = {
        "events/dt=2026-09-12/hour=03/odd.jsonl": events,
        "events/dt=2026-09-12/hour=03/😀.jsonl": rng.sample(events, 40),
        "events/dt=2026-09-12/hour=03/￮.jsonl": [make_collector_event(eventId="hot")]
        * 200,
        "events/dt=2026-09-13/hour=08/odd.jsonl": rng.sample(events, 20),
        "events//blank.jsonl": ["", ""],
        "/rooted/notes.JSONL": events[-3:],
        "loose.csv": orders,
    }
    for path, lines in files.items():
        for n, text in enumerate(lines, 1):
            yield dict(file_path=path, line_no=n, line_text=text)


def _generate_order_snapshot(rng: random.Random) -> Iterator[dict]:
    for n in range(1, 301):
        created_at = after(minutes=rng.randrange(-5, 130))
        yield dict(
            order_id=n, user_id="u-hot", amount=rng.randrange(40), created_at=created_at
        )
    for n, created_at in enumerate(
        [*_boundary_timestamps(NOON), *_boundary_timestamps(after(minutes=30))], 301
    ):
        yield dict(order_id=n, user_id="u-tie", created_at=created_at, status="paid")
    for n, updated_at in enumerate(_boundary_timestamps(LAST_DUMP_AT), 310):
        yield dict(order_id=n, updated_at=updated_at, amount=2**40)


def _generate_order_changes(rng: random.Random) -> Iterator[dict]:
    for n in range(500):
        change = dict(
            change_seq=n - 10,
            op=rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "delete"]),
            order_id=rng.choice([1, rng.randrange(270, 340)]),
            user_id=rng.choice(["u-hot", "u-1", f"u-moved-{n % 9}"]),
            status=rng.choice(["PAID", "PAID", "CANCELED", "Paid"]),
            amount=rng.randrange(3),
            updated_at=rng.choice(
                [*_boundary_timestamps(NOON), *_boundary_timestamps(LAST_DUMP_AT)]
            ),
            logged_at=rng.choice(
                _boundary_timestamps(LAST_DUMP_AT + timedelta(hours=rng.randrange(27)))
            ),
        )
        yield from [change] * rng.choice([1, 1, 3])


def _generate_event_outbox(rng: random.Random) -> Iterator[dict]:
    reasons = [
        *EDGE_CASE_TEXTS,
        None,
        5,
        -5,
        1.5,
        True,
        [],
        "x" * 143,
        "x" * 144,
        "a:b",
    ]
    payloads = [json.dumps({"orderId": 1, "reason": reason}) for reason in reasons]
    payloads += [
        "",
        "[]",
        '{"orderId":1',
        '{"orderId":"1:a","reason":"b"}',
        '{"orderId":null}',
    ]
    boundaries = [
        NOW + timedelta(minutes=minutes) for minutes in (-3 * 1440, -1440, -5, 0, 5, 65)
    ]
    for n in range(900):
        yield dict(
            outbox_id=n,
            event_type=rng.choice(["OrderPlaced", "OrderCancelled", "OrderPlaced "]),
            publisher=rng.choice([None, "job", "order-api"]),
            payload=rng.choice(payloads),
            status=rng.choice(
                [*["PENDING"] * 6, "ENQUEUED", "COMPLETED", "FAILED", "pending"]
            ),
            created_at=rng.choice(_boundary_timestamps(rng.choice(boundaries))),
            updated_at=rng.choice(_boundary_timestamps(rng.choice(boundaries))),
        )


def _generate_delivery_log(rng: random.Random) -> Iterator[dict]:
    statuses = [None, 199, 300, 399, 500, 503] * 3 + [200, 299, 400, 499]
    for n in range(1200):
        record = dict(
            record_seq=n,
            outbox_id=rng.choice([7, *rng.sample(range(-5, 95), 2)]),
            step=rng.choice([*["attempt"] * 5, "enqueue", "Attempt"]),
            http_status=rng.choice(statuses),
            logged_at=after(seconds=rng.randrange(1000)),
        )
        yield from [record] * rng.choice([1, 1, 6])


def _generate_benefits(_: random.Random) -> Iterator[dict]:
    for n, budget in enumerate([0, 0, -1, 900, 2**33], 9001):
        yield dict(benefit_id=n, budget=budget)


def _generate_payments(rng: random.Random) -> Iterator[dict]:
    boundaries = [datetime(2026, 6, 1), datetime(2026, 7, 1)]
    for n in range(800):
        benefit_id = rng.choice([9002, 9003, 9004, 9004, 9005, 9999])
        yield dict(
            payment_id=n,
            benefit_id=benefit_id,
            discount=2**31 - 1 if benefit_id == 9005 else rng.randrange(-20, 40),
            refunded=rng.choice([0, 0, 0, 1, 2, -1]),
            paid_at=rng.choice(_boundary_timestamps(rng.choice(boundaries))),
        )


def _generate_catalog_items(_: random.Random) -> Iterator[dict]:
    links = [None, dict(condition_id=None), dict(condition_id=1), dict(condition_id=1)]
    for n, price in enumerate([-1, 9999, 10_000, 500_000]):
        yield dict(item_id=n, price=price, discounts=links[: n + 1])


def _generate_request_log(rng: random.Random) -> Iterator[dict]:
    versions = [
        None,
        "",
        ".",
        "4",
        "04.7",
        "3..9",
        "3.4.0.x",
        "3.8.0",
        "3.10.0",
        "3.4.x",
    ]
    versions += [
        "999999999.0.0",
        "1000000000.0.0",
        "٣.4.0",
        "-1.0.0",
        " 5.0.0",
        "3.4.0\n",
    ]
    latencies = [None, float("nan"), float("inf"), float("-inf"), -1.0, 0.0]
    for n in range(700):
        request = dict(
            call_id=rng.choice([1, n // 3 + 2]),
            label=rng.choice(["hot", "hot", None]),
            platform=rng.choice([None, "ios", "android", "web", "IOS"]),
            channel=rng.choice([None, "production", "beta", "internal"]),
            app_version=rng.choice(versions),
            arrived_at=after(
                milliseconds=rng.randrange(-20, 20), microseconds=rng.randrange(2)
            ),
            latency_ms=rng.choice([rng.choice(latencies), rng.random(), rng.random()]),
            outcome=rng.choice([None, "ok", "OK", "rejected", "timeout"]),
        )
        request["attempt_no"] = n + 1 if request["call_id"] == 1 else n % 3 + 1
        yield from [request] * rng.choice([1, 2])
    yield dict(call_id=-1, label="never measured")
    for n, latency in enumerate([3.0, 3.001, 0.0, None, 1e300]):
        arrived_at = after(milliseconds=7 * n - 18)
        yield dict(
            call_id=-2 - n,
            label="report.export",
            arrived_at=arrived_at,
            latency_ms=latency,
        )
    yield dict(call_id=-9, arrived_at=after(days=-3), latency_ms=9e7, outcome="timeout")


def _generate_server_work(rng: random.Random) -> Iterator[dict]:
    for n in range(400):
        started_at = after(
            seconds=rng.randrange(-2, 3) * 30, microseconds=rng.randrange(2)
        )
        finished_at = started_at + timedelta(
            seconds=rng.choice([-1, 0, 0.5, 30, 60, 150])
        )
        record = dict(
            call_id=1,
            attempt_no=n + 1,
            server_id=rng.choice([1, 1, 2]),
            workers=rng.choice([2, 2, 8]),
            started_at=rng.choice([None, *[started_at] * 5]),
            finished_at=rng.choice([None, *[finished_at] * 5]),
        )
        yield from [record] * rng.choice([1, 2])
    yield dict(call_id=-1, server_id=3)


_ROUTES = ("collector", "gateway", "server", "Gateway")
_ROW_GENERATORS = {
    "lake_events": _generate_lake_events,
    "tool_events": _generate_tool_events,
    "ingest_requests": _generate_ingest_requests,
    "landing_lines": _generate_landing_lines,
    "order_snapshot": _generate_order_snapshot,
    "order_changes": _generate_order_changes,
    "event_outbox": _generate_event_outbox,
    "delivery_log": _generate_delivery_log,
    "benefits": _generate_benefits,
    "payments": _generate_payments,
    "catalog_items": _generate_catalog_items,
    "request_log": _generate_request_log,
    "server_work": _generate_server_work,
}
