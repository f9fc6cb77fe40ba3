"""Helpers for building raw test tables. All values, including malformed text, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtime.schemas import RAW_TABLES, VIEW_SCHEMA

VALID_LINE = (
    "SID1,U1,CH001,One,Quiz,News,2025-04-14 20:15:00,42,North,Premium,Mobile,Android,True,2,"
    "150.5,0.83,1,91.25"
)
VALID_VIEW = dict(
    zip(
        VIEW_SCHEMA.names,
        (
            "SID1",
            "U1",
            "CH001",
            "One",
            "Quiz",
            "News",
            datetime(2025, 4, 14, 20, 15),
            42,
            "North",
        )
        + ("Premium", "Mobile", "Android", True, 2, 150.5, 0.83, 1, 91.25),
    )
)
VIEW_HEADER = ",".join(VIEW_SCHEMA.names)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# The last two strings sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "back\\slash",
    "#1",
    "null",
    " pad ",
    "Unknown",
    "é",
] + [
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{TELEVISION}",
]


def view(**overrides: object) -> dict:
    """Return ``VALID_VIEW`` with the given columns overridden."""
    return VALID_VIEW | overrides


def line(**overrides: str) -> str:
    """Return the CSV line ``VALID_LINE`` with the given fields overridden."""
    return ",".join(
        (dict(zip(VIEW_SCHEMA.names, VALID_LINE.split(","))) | overrides).values()
    )


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a raw table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_tables(folder: Path, **tables: list) -> str:
    """Write all raw tables to ``folder`` as Parquet, leaving unspecified tables empty."""
    for name, schema in RAW_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, base_dir: str, seed: int = 1) -> str:
    """Copy the tables in ``base_dir`` to ``folder``, appending edge-case rows to each."""
    rng = random.Random(seed)
    edge_cases = {
        "viewership_logs": _make_edge_case_views(rng),
        "viewership_records": _make_edge_case_records(rng),
        "landing_files": _make_edge_case_files(),
        "channel_metadata": [
            ("", None, None, "", " 2001 "),
            ("X", "One", "Unknown", None, "1e3"),
        ],
        "demographics": _make_edge_case_profiles(rng),
        "daily_revenue": _make_edge_case_revenue(rng),
        "revenue_deliveries": _make_edge_case_deliveries(rng),
        "inventory_messages": _make_edge_case_messages(rng),
        "store_manager": [
            (-7, None),
            (-7, None),
            (None, "x"),
            (2**40, "b"),
            (2**40, "B"),
        ],
    }
    return write_tables(
        folder,
        **{name: read_rows(base_dir, name) + edge_cases[name] for name in edge_cases},
    )


def _make_edge_case_views(rng: random.Random) -> list[dict]:
    # Coarse timestamps produce ties and back-to-back views. One date has a DST transition.
    days = [
        datetime(2025, 3, 2),
        datetime(2025, 3, 9),
        datetime(2025, 4, 8),
        datetime(1969, 12, 31),
    ]
    pools = {
        "session_id": [None, "", "S", "T"],
        "user_id": [None, "", "U1", "U1", "u1", "user_id", "U15"],
        "channel_id": [None, "", "CH001", "X", *EDGE_CASE_STRINGS[-2:]],
        "show_name": [None, *EDGE_CASE_STRINGS],
        "genre": [None, "", "News", "Kids", "Odd"],
        "duration_minutes": [None, -5, 0, 1, 30, 30, 60, 180, 181, 2**31 - 1],
        "region": [None, "", "North"],
        "subscription_type": [None, "Free", "Basic", "Premium", "premium"],
        "device": [None, "", "Smart TV"],
        "is_live": [None, True, False],
        "ads_watched": [None, -1, 0, 1, 5, 2**31 - 1],
        "ad_revenue": [None, 0.0, -0.0, 1.005, -2.675, 10.0] * 6
        + [math.nan, math.inf, 1e17],
        "engagement_score": [None, 0.2, 1.0, 0.5, 7.0] * 6 + [math.nan],
        "buffer_count": [None, 0, 2, 3, 4],
        "completion_percentage": [None, 20.0, 90.0, 100.0, 250.0] * 6 + [math.nan],
    }
    views = []
    for _ in range(400):
        offset = timedelta(
            minutes=30 * rng.randrange(-4, 10), microseconds=rng.choice([0, 0, 1])
        )
        start = rng.choice(days) + offset if rng.random() < 0.95 else None
        views.append(
            view(timestamp=start, **{name: rng.choice(pools[name]) for name in pools})
        )
    hot_key_views = [
        view(
            user_id="crowd",
            channel_id=rng.choice(["CH001", "CH002", "X"]),
            subscription_type=rng.choice(["Free", "Basic", "Premium"]),
            timestamp=datetime(2025, 3, 3) + timedelta(minutes=rng.randrange(20_000)),
        )
        for _ in range(1_200)
    ]
    return views + views[:30] + hot_key_views


def make_edge_case_lines() -> list[str]:
    """Return CSV lines covering edge cases of the wire format."""
    quoted = [
        '"' + text.replace('"', '""') + '"'
        for text in [*EDGE_CASE_STRINGS, '"', '""', "x" * 20_000]
    ]
    numbers = [
        "+7",
        " 7 ",
        "007",
        "\t7",
        "7.",
        ".5",
        "1e3",
        "1e999",
        "NaN",
        "7d",
        "2147483648",
        "٧",
    ]
    timestamps = [
        "2025-03-09 02:30:00",
        "2025-02-30 10:00:00",
        "2025-04-14 24:00:00",
        "2025-04-14",
    ]
    return [
        *(line(show_name=text, region=text) for text in quoted),
        *(
            line(session_id=text)
            for text in ["", '""', " S", "#S", "\tS", f"{BOM}S", "\0S"]
        ),
        *(
            line(show_name=text)
            for text in ['a"b', '"a"b', '"a', ' "a"', "a\rb", "a\x85b", "\\"]
        ),
        *(line(duration_minutes=text) for text in numbers),
        *(line(completion_percentage=text) for text in numbers),
        *(line(timestamp=text) for text in timestamps),
        *(line(is_live=text) for text in ["tRuE", "yes", "1", " true"]),
        *(
            "," * 17,
            "," * 18,
            " ",
            '""',
            VALID_LINE + ",",
            VIEW_HEADER,
            VIEW_HEADER.upper(),
        ),
    ]


def _make_edge_case_records(rng: random.Random) -> list[tuple]:
    payloads = [
        text.encode() for text in [*make_edge_case_lines(), "", VALID_LINE + "\n"]
    ]
    payloads += [
        b"\xff",
        b"\xed\xa0\x80" + VALID_LINE.encode(),
        VALID_LINE.encode() + b"\xc3",
    ]
    base_time = datetime(2025, 4, 14, 23, 59, 40)
    return [
        (
            -index,
            base_time + timedelta(seconds=rng.randrange(40)),
            rng.choice("kK"),
            payload,
        )
        for index, payload in enumerate(payloads * 2, start=1)
    ]


def _make_edge_case_files() -> list[tuple]:
    files = [
        (
            "viewership_logs",
            BOM + "\r\n\n" + "\r\n".join(['"broken', *make_edge_case_lines()]),
        ),
        ("viewership_logs", f"{VIEW_HEADER}\n{VALID_LINE}\r\r\n{VALID_LINE}\r"),
        ("viewership_logs", BOM),
        (
            "ad_revenue",
            'file_id,Date,date,"a,b",a.`b,Currency\n1,x,2025-03-01,2,3,EUR\n1,2\n',
        ),
        ("ad_revenue", "date,date\n2025-03-01,2025-03-02\n"),
        ("ad_revenue", "date,\n2025-03-01,\n"),
        ("ad_revenue", "impressions,ad_revenue\n 12 ,1e2\n1.5,n/a\n,\n"),
        ("demographics", 'gender,user_id\nA,U1\nB,U1\nC,\n"",new\n'),
        ("demographics", "User_id\nU2\n"),
        (
            "It's ${odd}/`",
            "a,A,t,d,'\\\n1,1.0,2025-03-09 02:30:00,2025-03-09,\n 2,2,,,TRUE\n",
        ),
        ("", "only_a_header\n"),
    ]
    return [
        (-index, folder, datetime(2025, 4, 15), content)
        for index, (folder, content) in enumerate(files, start=1)
    ]


def _make_edge_case_profiles(rng: random.Random) -> list[tuple]:
    values = [None, "", "Male", "18-25", *EDGE_CASE_STRINGS[-4:]]
    users = [None, "", "U1", "u1", "crowd"] * 4
    rows = [(user, *(rng.choice(values) for _ in range(4))) for user in users]
    return [*rows, ("user_id", "gender", "age_group", "region", None)]


def _make_edge_case_revenue(rng: random.Random) -> list[tuple]:
    amounts = {
        "X": [None, 0.0, -0.01, 1.005, -100.0, 100.0, 9e15],
        "": [5.0] * 9 + [5.01],
        "wild": [math.nan, math.inf, 1e17, 1.0],
    }
    days = [f"2025-03-{day:02d}" for day in range(1, 20)] + [
        "2025-02-30",
        "2025-3-1",
        " 2025-03-21",
    ]
    rows = [
        (channel, None, day, rng.choice(amounts[channel]))
        for channel in amounts
        for day in days
    ]
    return rows + rows[::7]


def _make_edge_case_deliveries(rng: random.Random) -> list[tuple]:
    arrival_times = [
        datetime(2025, 4, 12),
        datetime(2025, 4, 12),
        datetime(2025, 4, 12, 0, 0, 0, 1),
    ]
    names = [
        None,
        "two\nlines",
        "two\r\nlines",
        "cr\r",
        "\0",
        "\N{TELEVISION}\t",
        *EDGE_CASE_STRINGS,
    ]
    days = [f"{day:02d}-03-2025" for day in range(1, 30)]
    days += [None, "", "2025-03-01", "31-02-2025", "1-3-2025", "01-03-2025\n"]
    amounts = [None, "", "1", "1.0", " 2 ", "-0", "0", "1e999", "NaN"]
    channels = [None, "", " ", "X", "X", "X", "X", "X", "X", "X", "X", "X", "#", "a,b"]
    return [
        (
            -file_id,
            row_number,
            arrived_at,
            *(rng.choice(pool) for pool in (channels, names, days, amounts)),
        )
        for file_id, arrived_at in enumerate(arrival_times, start=1)
        for row_number in range(600)
    ]


def _make_edge_case_messages(rng: random.Random) -> list[tuple]:
    def make_body(store: object = -7, quantity: object = 1, sku: str = '"A"') -> str:
        return f'{{"store_id": {store}, "sku_id": {sku}, "sku_name": "%s\\n", "quantity": {quantity}}}'

    bodies = [
        *(
            make_body(quantity=text)
            for text in ['" +5 "', "5.0", "1e2", "2147483648", "true", "[1]", "01"]
        ),
        *(
            make_body(sku=text)
            for text in ["5", '""', '"\\u0041"', "{}", "null", "'A'"]
        ),
        *(make_body(store=text) for text in [2**40, 2**63, '"-7"', 999_999]),
        *(
            "",
            "null",
            "{}",
            "[]",
            '"text"',
            make_body() + " x",
            make_body() + "]",
            make_body() * 2,
            f" {make_body()}\n",
        ),
        make_body().replace("store_id", "Store_id"),
        *(make_body(quantity=quantity) for quantity in range(-3, 200)),
    ]
    base_time = datetime(2025, 3, 8, 20)
    rows = [
        (
            -index,
            base_time
            + timedelta(minutes=20 * rng.randrange(150), microseconds=index % 2),
            text,
        )
        for index, text in enumerate(bodies, start=1)
    ]
    return rows + rows[::5]
