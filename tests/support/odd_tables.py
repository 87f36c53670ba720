"""Generate a small warehouse of edge cases. All data, including malformed strings, is synthetic.

Nullable columns contain frequent nulls, and in tables without a key, a third of the rows are
duplicates of a single row.
"""

import itertools
import math
import random
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from plumbline.functions.verdicts import VERDICTS
from plumbline.jobs.metering import SCHEMAS
from plumbline.sources.local import as_struct

ALL_SCHEMAS = SCHEMAS | {
    "events": "event_type string, props string",
    "customer": "c_custkey bigint",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "lineitem": """l_orderkey bigint, l_linenumber int, l_quantity double, l_extendedprice double,
        l_discount double, l_tax double, l_shipdate timestamp_ntz""",
}

DOUBLES = [None, None, math.nan, math.inf, -math.inf, 0.0, -1.5, 1e300]
TEXTS = [
    None,
    "",
    "  ",
    "NULL",
    "card",
    "Card",
    "card ",
    "caf\u00e9",
    "cafe\u0301",
    '电 "x"\n\\',
]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 30),
    datetime(2000, 1, 1),
    datetime(2024, 1, 31, 23, 59, 59, 999_999),
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 31, 23, 59, 59, 999_999),
    datetime(2024, 4, 1),
]
DATE_STRINGS = [
    None,
    "",
    "20240230",
    "2024-2-5",
    " 20240301",
    "2024030100",
    "2023/12-31",
    "n/a",
]
JSON_STRINGS = [
    "",
    "[1]",
    "{}",
    '{"k":1',
    '{"K":3}',
    '{"k":"12"}',
    '{"k":1.5}',
    '{"a":{"k":95}}',
]


class EdgeCaseRandom(random.Random):
    """A random generator that mixes typical values with occasional edge cases."""

    def mostly(self, typical_value, edge_cases=(None,)):
        return self.choice(edge_cases) if self.random() < 0.15 else typical_value

    def moment(self):
        return datetime(2024, 2, 26) + timedelta(minutes=20 * self.randrange(8 * 72))

    def decimal(self, limit, scale):
        return Decimal(self.randrange(limit * 10**scale)).scaleb(-scale)

    def repeated(self, rows):
        rows = [*rows, *self.sample(rows, len(rows) // 10)]
        rows += [self.choice(rows)] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def write_edge_case_tables(output_dir, rules_from, seed=1):
    """Write all job input tables, copying the control tables unchanged from ``rules_from``."""
    for path in [
        *rules_from.glob("*rule*.parquet"),
        *rules_from.glob("*date_parameter.parquet"),
    ]:
        shutil.copyfile(path, output_dir / path.name)
    for name, rows in _tables(EdgeCaseRandom(seed)).items():
        schema = to_arrow_schema(as_struct(ALL_SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _tables(rng):
    payments = [_make_payment(rng, payment_id) for payment_id in range(150)]
    payment_copies = [
        _make_payment_copy(rng, payment) for payment in rng.choices(payments, k=200)
    ]
    return {
        "station": [
            (station_id, f"S{station_id}", rng.choice(TEXTS), voltage)
            for station_id, voltage in enumerate(
                [230.0, 230.0, 225.0, None, math.nan, 0.0, 230.0]
            )
        ],
        "meter": [_make_meter(rng, meter_id) for meter_id in range(-3, 60)],
        "meter_reading": rng.repeated([_make_reading(rng) for _ in range(600)]),
        "reading_review": [
            (
                review_id,
                rng.randrange(900),
                rng.choice([True, False, None]),
                rng.moment(),
            )
            for review_id in range(300)
        ],
        "daily_usage": rng.repeated([_make_usage(rng) for _ in range(250)]),
        "payment": payments[10:],
        "payment_copy": rng.repeated(payment_copies),
        "result_detail": rng.repeated([_detail(rng) for _ in range(400)]),
        "result_overview": rng.repeated([_make_overview(rng) for _ in range(50)]),
        "events": rng.repeated([_make_event(rng) for _ in range(200)]),
        "customer": [(customer_id,) for customer_id in range(20)],
        "orders": [
            (
                order_id,
                rng.mostly(rng.randrange(24)),
                rng.mostly(datetime(1995, 1, order_id + 1)),
            )
            for order_id in range(30)
        ],
        "lineitem": rng.repeated([_make_order_line(rng) for _ in range(100)]),
    }


def _make_meter(rng, meter_id):
    serial, account = (
        rng.mostly(
            rng.choice(["n{}", "N{}", " n{} "]).format(rng.randrange(90)), edge_cases
        )
        for edge_cases in (
            [None, "", " unknown", "Ｎ1", "\u00a0"],
            [None, "  ", "UNKNOWN"],
        )
    )
    address_parts = itertools.product(["Elm", None], ["1", "12"], ["23", "3"])
    address = dict(
        zip(["street", "block_no", "unit_no"], rng.choice(list(address_parts)))
    )
    return (
        meter_id,
        rng.mostly(rng.randrange(9)),
        serial,
        account,
        rng.mostly(rng.choice(["flat", "Flat", "o'clock"]), TEXTS),
        rng.mostly(rng.randrange(70)),
        rng.mostly(date(rng.randrange(2018, 2024), 2, 28)),
        rng.mostly(address),
        rng.choice([None, [], [None, "a"], ["b", "a"]]),
        rng.mostly(rng.choice(TEXTS), ["long " * 4000]),
    )


def _make_reading(rng):
    timestamp = rng.moment()
    forecast = round(rng.uniform(0.2, 3), 1)
    read_at = rng.mostly(timestamp, TIMESTAMPS)
    delay = timedelta(
        seconds=rng.choice([0, 5, 600, 3600, 3600.5, -0.5, -700_000, 1_500_000])
    )
    return (
        rng.randrange(900),
        rng.mostly(rng.randrange(64)),
        rng.mostly(rng.randrange(6), [None, 99]),
        read_at,
        timestamp + delay,
        rng.mostly(read_at and f"{read_at:%Y%m%d}", DATE_STRINGS),
        rng.mostly(read_at and f"{read_at:%Y%m%d%H}", [None, "2024030124", "20240301"]),
        rng.mostly(round(forecast * rng.gauss(1, 0.15), 2), DOUBLES),
        rng.mostly(forecast, DOUBLES),
        rng.mostly(
            round(rng.gauss(230, 8), 0),
            DOUBLES if timestamp.day % 2 else [207.0, 253.0],
        ),
        round(rng.gauss(230, 8), 0),
        round(rng.gauss(230, 8), 0),
        rng.mostly(-rng.randrange(120), [None, -(2**31)]),
        rng.choice(TEXTS),
    )


def _make_usage(rng):
    day = rng.moment().strftime(rng.choice(["%Y%m%d", "%Y-%m-%d", "%Y/%m/%d"]))
    return (
        rng.mostly(rng.randrange(12), range(12, 99)),
        rng.mostly(day, [*DATE_STRINGS, "20240201", "20240331"]),
        rng.mostly(rng.decimal(40, 0)),
        rng.mostly(rng.decimal(400, 3)),
        datetime(2024, 4, rng.randrange(1, 3)),
    )


def _make_payment(rng, payment_id):
    paid_at = rng.moment() + timedelta(days=rng.choice([-8, 12]))
    amount = rng.mostly(rng.decimal(600, 2) - 50)
    meter_id = rng.mostly(rng.randrange(60))
    channel = rng.choice(TEXTS)
    return payment_id, meter_id, paid_at.date(), amount, channel, paid_at


def _make_payment_copy(rng, payment):
    payment_id, meter_id, pay_date, amount, channel, paid_at = payment
    delay = timedelta(
        seconds=rng.choice([-1, 0, 60, 50_000, 86_400, 86_400.001, 2_000_000])
    )
    pay_date = rng.mostly(pay_date)
    channel = rng.mostly(channel, TEXTS)
    return payment_id, meter_id, pay_date, amount, channel, paid_at + delay


def _make_run(run_index):
    day = date(2023, 11, 10) + timedelta(days=run_index)
    return f"{run_index:032x}", str(1_700_000_000_000 + run_index // 2), f"{day:%Y%m%d}"


def _detail(rng):
    run_id, version, run_date = _make_run(rng.randrange(50))
    sample = f'{{"station_code":"S{rng.randrange(3)}","n":{rng.randrange(2)}}}'
    verdict = rng.choice(VERDICTS)
    result = rng.mostly(rng.choice([verdict.good, verdict.bad]), [None, "NULL"])
    sample = rng.mostly(sample, [sample[:-1], *JSON_STRINGS])
    return run_id, sample, result, "", version, run_date, "20231101", "20231130"


def _make_overview(rng):
    run_id, version, run_date = _make_run(rng.randrange(5, 60))
    item = (
        rng.choice(["a", "A", "b's"]),
        "BasicKind",
        "nullCheck",
        "scene1",
        "select x",
        "x",
    )
    return run_id, *item, rng.choice(["passed", "failed"]), version, run_date


def _make_event(rng):
    valid_json = f'{{"k": {rng.randrange(-5, 100)}}}'
    return rng.choice(TEXTS), rng.mostly(
        valid_json, [None, f'{{"k":{2**63}}}', *JSON_STRINGS]
    )


def _make_order_line(rng):
    measures = [
        float(rng.randrange(5)),
        900.0 * rng.randrange(9),
        0.08,
        rng.randrange(10) / 100,
    ]
    return (
        rng.randrange(5, 40),
        rng.mostly(rng.randrange(4)),
        *[rng.mostly(measure, DOUBLES) for measure in measures],
        rng.mostly(rng.moment(), TIMESTAMPS),
    )
