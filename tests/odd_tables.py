"""Small tables covering edge cases: hot keys, ties, boundary values, nulls, extreme IDs and unusual strings.

All data is synthetic, and the malformed lines and payloads are deliberately corrupted.
"""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidewatch.sources import tables

# 2025-02-27 00:00:00 UTC, so that behavior events fall on both sides of the model evaluation cutoff date.
_START_EPOCH_SECONDS = 1740614400
_EDGE_SECONDS = [946684799, 946684800, 4102444799, 4102444800, 0, -5]

# The first ID is a hot key; the large IDs would lose precision if cast to floating point.
_IDS = [7, 7, 7, 7, 7, 0, -3, 10, 9, 2**63 - 1, 2**63 - 2, -(2**63)]
_CATEGORIES = [1, 1, 2, 3, 4, -(2**31)]
_BEHAVIORS = ["pv"] * 9 + ["cart", "cart", "buy", "buy", "fav", "PV", " pv", ""]
_ADDRESSES = ["10.0.0.1"] * 5 + [
    "10.0.0.2",
    "10.0.0.10",
    " 10.0.0.1",
    "::1",
    "",
    "-",
    'a"\\b',
    "Ａ",
    "\U0001f600",
]
_URLS = ["/"] * 4 + [
    "/a",
    "/A",
    "/a?x=1",
    "/a#y",
    "/b",
    "/c",
    "?q",
    "/s.CSS",
    "/s.js?v=1",
    "/s.jſ",
    "/%s",
]
_URLS += ["/é", "/e\u0301", "/Ａ", "/\U0001f600", "/s.png\u2028", "/t\tab"]

_BAD_BEHAVIOR_LINES = [
    "\ufeff1,2,3,pv,1740614400",
    "",
    " ",
    ",,,,",
    "user,item,category,behavior,time",
    "1,2,3,pv",
    "1,2,3,pv,",
    '1,"2",3,pv,1740614400',
    "1, 2,3,pv,1740614400",
    "1,2,3,pv,1740614400 ",
    "1,2,3,pv,1740614400\u2028",
    "1,2,3,pv,1740614400.0",
    "1,2,3,pv,1740614400000",
    "1,2,2147483648,pv,1740614400",
    "9223372036854775808,2,3,pv,1740614400",
    "1,2,3,pv,9223372036854775807",
    "1,2,3,pv,9223372036854775808",
    "1,２,3,pv,1740614400",
    "+,2,3,pv,1740614400",
    "1e3,2,3,pv,1740614400",
]
_EDGE_CASE_BEHAVIOR_LINES = [
    "+1,0000000000000000000000007,-2147483648,pv,+01740614400,more,fields",
    '1,2,3,"pv",1740614400,',
]
_EDGE_CASE_TIMES = [
    "29/02/2025:00:00:00",
    "29/02/2024:23:59:59",
    "32/01/2025:00:00:00",
    "27/13/2025:00:00:00",
    "27/02/2025:24:00:00",
    "27/02/2025:23:59:60",
    "7/02/2025:00:00:00",
    "27/02/2025:00:00:00.5",
    "27-02-2025:00:00:00",
    "2７/02/2025:00:00:00",
    "31/12/1999:23:59:59",
    "01/01/2000:00:00:00",
    "01/01/2100:00:00:00",
    "01/01/0000:00:00:00",
    "10/03/2024:02:30:00",
]
_EDGE_CASE_ACCESS_LINES = [
    "\ufeff10.0.0.1 - - 27/02/2025:00:00:00 +0000 GET /",
    "",
    "       ",
    "10.0.0.1 - - 27/02/2025:00:00:00 +0000 GET",
    "10.0.0.1 - - 27/02/2025:00:00:00 +0000 GET   ",
    "10.0.0.1 - - 27/02/2025:00:00:00 +0000 GET  empty-url",
    "10.0.0.1 - - 27/02/2025:00:00:00 +0000 GET \t",
    "10.0.0.1 -  - 27/02/2025:00:00:00 +0000 GET /",
    "   27/02/2025:00:00:00  GET / HTTP/1.1 200 ",
    "10.0.0.1\t-\t-\t27/02/2025:00:00:00\t+0000\tGET\t/",
    *(f"10.0.0.1 - - {time} +0000 GET /" for time in _EDGE_CASE_TIMES),
]
_BAD_PAYLOADS = [
    None,
    b"\xff",
    b"1,2,3,pv,1740614400,\xc3",
    b"1,2,3,\xed\xa0\x80,1740614400",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_table(data_dir: Path, table: tables.Table, rows: list[tuple]) -> None:
    fields = (field.split() for field in table.schema.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        data_dir / f"{table.name}.parquet",
        row_group_size=100,
    )


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = _RandomDataGenerator(seed)
    actions = [
        (
            event_id,
            rng.key(),
            rng.key(),
            rng.or_null(_CATEGORIES),
            rng.or_null(_BEHAVIORS),
            time,
        )
        for event_id, time in rng.events(
            1500, [0] * 40 + [1] * 20 + [59, 60, 300, 1800, 1801, 3600]
        )
    ]
    write_table(
        data_dir,
        tables.BEHAVIOR_EVENTS,
        actions + rng.choices(actions, k=100) + [actions[0]] * 100,
    )

    lines = [
        f"{rng.choice(_IDS)},{rng.choice(_IDS)},1,{rng.choice(_BEHAVIORS)},{time}"
        for time in rng.times(400, [0, 0, 1, 20, 299, 300, -250])
    ]
    lines = _BAD_BEHAVIOR_LINES + _EDGE_CASE_BEHAVIOR_LINES + lines + lines[:10]
    write_table(
        data_dir,
        tables.BEHAVIOR_LINES,
        [(n, rng.arrival(n), line) for n, line in enumerate(lines)],
    )

    payloads = _BAD_PAYLOADS + [
        line.encode() for line in lines for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    messages = [
        (n, n % 3, 1000 + 2 * n, rng.arrival(n), payload)
        for n, payload in enumerate(payloads)
    ]
    write_table(data_dir, tables.BEHAVIOR_MESSAGES, messages)

    access_lines = _EDGE_CASE_ACCESS_LINES + [
        f"{rng.choice(_ADDRESSES)} - - {datetime.fromtimestamp(time, timezone.utc):%d/%m/%Y:%H:%M:%S} +0800 "
        f"{rng.choice(['GET'] * 6 + ['POST', 'get'])} {rng.choice(_URLS)}"
        for time in rng.times(
            900, [0] * 50 + [1] * 20 + [5, 10, 11, -3, -10, -11, -70, 75, 1800]
        )
    ]
    write_table(
        data_dir,
        tables.ACCESS_LINES,
        [(-n, rng.arrival(n), line) for n, line in enumerate(access_lines)],
    )

    login_event_types = ["fail"] * 6 + ["success", "success", "logout", "FAIL"]
    gaps = [0, 0, 0, 1, 1, 500, 500, 1000, 1999, 2000, 2001] * 4 + [
        899_999,
        900_000,
        900_001,
    ]
    logins = [
        (
            event_id,
            rng.key(),
            rng.or_null(_ADDRESSES),
            rng.or_null(login_event_types),
            time,
            rng.arrival(n),
        )
        for n, (event_id, time) in enumerate(rng.events(900, gaps, per_second=1000))
    ]
    write_table(data_dir, tables.LOGIN_EVENTS, logins)

    order_event_types = ["create"] * 4 + ["pay"] * 2 + ["cancel", "Pay"]
    orders = [
        (event_id, rng.key(), rng.or_null(order_event_types), time, rng.arrival(n))
        for n, (event_id, time) in enumerate(
            rng.events(600, [0] * 6 + [1, 300, 300, 899, 900, 901])
        )
    ]
    write_table(data_dir, tables.ORDER_EVENTS, orders)

    reviews = [
        (n, ip, rng.or_null([True, False]), rng.arrival(n))
        for n, ip in enumerate([*_ADDRESSES, "other"])
    ]
    write_table(data_dir, tables.IP_REVIEWS, reviews)
    return str(data_dir)


class _RandomDataGenerator(random.Random):
    def or_null(self, values: list):
        return None if self.random() < 0.04 else self.choice(values)

    def key(self) -> int | None:
        return self.or_null(_IDS)

    def times(self, count: int, gaps: list[int], per_second: int = 1) -> list[int]:
        return list(
            itertools.accumulate(
                self.choices(gaps, k=count - 1),
                initial=_START_EPOCH_SECONDS * per_second,
            )
        )

    def events(
        self, count: int, gaps: list[int], per_second: int = 1
    ) -> list[tuple[int, int | None]]:
        """Return shuffled event IDs paired with mostly ascending timestamps, a few of which are null or extreme."""
        edge_times = [
            None,
            2**63 - 1,
            *(second * per_second for second in _EDGE_SECONDS),
        ]
        times = [
            self.choice(edge_times) if self.random() < 0.04 else time
            for time in self.times(count, gaps, per_second)
        ]
        return list(zip(self.sample(range(2**62, 2**62 + count), count), times))

    def arrival(self, row_index: int) -> datetime:
        """Return an arrival time that advances about a minute per row, with jitter for ties and out-of-order rows."""
        return datetime.fromtimestamp(
            _START_EPOCH_SECONDS + 60 * (row_index + self.randrange(4)), timezone.utc
        )
