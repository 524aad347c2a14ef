"""Generate random test tables with a high rate of edge cases.

All values, including the corrupt response bodies, are synthetic. They have low cardinality, so
ties, duplicates and boundary cases are frequent, and one hot key holds a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from tests import brute_force
from tests.support import day, make_listing, request, write_parquet
from tierhouse.sources import inputs

VALUES = {
    "name": [
        "Mill",
        " Mill",
        "mill",
        "Mills",
        "Hill Ale",
        "Mühle 🍺",
        "Muhle 🍻",
        "",
        None,
    ],
    "brewery_type": ["micro", "micro", "micro ", "MICRO", "nano", "bar\t", "", None],
    "city": ["Élby", "Élby", "Elby", "elby.", " Elby", "Oru", "  ", None],
    "state": ["Wen", "Wen", "Wen", "Wen ", "Tal", "", None],
    "country": ["Ostrelland"] * 4
    + [" Ostrelland", "OSTRELLAND", "A/B", "01", "Ю", "", None],
    "address_2": [None, "", "Unit\n1"],
    "street": [None, "1 Quay"],
    "phone": [
        None,
        "",
        "n/a",
        "000",
        "(555) 0100-200",
        "555.0100.200",
        "+830 555 1",
        "５５ 71",
    ],
    "latitude": [
        None,
        "0",
        "",
        "n/a",
        "1.5",
        "1.50",
        " 15e-1",
        "1.5012",
        "1,5",
        "91",
        "NaN",
    ],
    "longitude": [None, "0", "179.9995", "-179.9991", "-179.998", "7", "1.5d"],
    "website_url": [
        None,
        None,
        "",
        "https://pages.example/",
        "a.example",
        " a.example",
    ],
}

# Timestamps at and around the cutoffs used by the queries.
BOUNDARY_TIMESTAMPS = [
    datetime(2025, 2, 27),
    datetime(2025, 3, 1),
    datetime(2025, 4, 1, 12),
    datetime(2025, 4, 15, 12),
    datetime(2025, 4, 23, 12),
    datetime(2025, 4, 30),
    datetime(2025, 4, 30, 12),
    datetime(2025, 5, 1),
    datetime(2025, 5, 3),
    datetime(2025, 5, 8),
]

EVENT_SCHEMA = (
    StructType()
    .add("event_id", LongType())
    .add("ts", TimestampNTZType())
    .add("user_id", LongType())
    .add("event_type", StringType())
)


class MessyDataGenerator:
    """Seeded random row generator for each input table."""

    def __init__(self, seed: int, ids: int = 60, hot: bool = True) -> None:
        self.hot_keys = ["hot"] * 6 if hot else []
        self.random = random.Random(seed)
        self.ids = ["", "k1 ", "K1", *(f"k{i}" for i in range(ids))]
        self.usual = {key: self._values() for key in ["hot", None, *self.ids]}

    def record(self) -> dict:
        """Generate a record with its ID's default values, resampling one field half the time."""
        key = self.pick(*self.hot_keys, None, *self.random.sample(self.ids, 11))
        overrides = self.random.sample(
            sorted(self._values().items(), key=str), self.pick(0, 1)
        )
        return make_listing(key, **{**self.usual[key], **dict(overrides)})

    def time(self) -> datetime:
        return self.pick(*BOUNDARY_TIMESTAMPS) + timedelta(
            microseconds=self.pick(-1, 0, 0, 0, 1)
        )

    def feed(self, num_rows: int = 300) -> list[dict]:
        rows = []
        for record_no in self.random.sample(range(10 * num_rows), num_rows):
            batch_ts = day(self.pick(0, 1, 2, 4))
            landed_at = batch_ts + timedelta(
                hours=self.pick(0, 1, 24, 50), microseconds=self.pick(-1, 0)
            )
            rows.append(
                {
                    "record_no": record_no,
                    "batch_ts": batch_ts,
                    "landed_at": landed_at,
                    **self.record(),
                }
            )
        null_key_row = {
            "record_no": -1,
            "batch_ts": day(3),
            "landed_at": day(3),
            **make_listing(None),
        }
        return self._with_copies([*rows, null_key_row])

    def bronze(self, num_rows: int = 200) -> list[dict]:
        return self._with_copies(
            [
                {
                    **self.record(),
                    "start_timestamp": self.time(),
                    "end_timestamp": self.pick(None, self.time()),
                }
                for _ in range(num_rows)
            ]
        )

    def silver(self, num_rows: int = 120) -> list[dict]:
        rows = [brute_force.clean_record(self.record()) for _ in range(num_rows)]
        for row in rows[: num_rows // 4]:
            coords = {
                "latitude": self.pick(1.5, 1.501, -1.5),
                "longitude": self.pick(7.0, 180.0),
            }
            row.update(
                coords, country="Ostrelland", state="Wen", city=self.pick("Élby", "Oru")
            )
        return self._with_copies(
            [{**row, "update_timestamp": self.time()} for row in rows]
        )

    def request_log(self, num_fetches: int = 40) -> list[dict]:
        rows = []
        for fetch_id in range(num_fetches):
            for page in self.random.sample(range(6), 5):
                for attempt in self.random.sample(range(5), self.pick(1, 3, 4, 5)):
                    records = [self._object() for _ in range(self.pick(0, 2, 9))]
                    body = self.pick(
                        *[records] * 9, None, '[{"id": "cut', "{}", "<p>", "[1]"
                    )
                    status = self.pick(*[200] * 7, 204, 399, 400, None)
                    rows.append(request(fetch_id, page, body, attempt, status))
        return rows

    def runs(self, num_rows: int = 400) -> list[dict]:
        rows = []
        for run_id in self.random.sample(range(10 * num_rows), num_rows):
            start = self.time() + timedelta(hours=self.pick(0, 1, 12))
            end = start + timedelta(hours=self.pick(-1, 0, 0.5, 1, 12, 24, 70))
            rows.append(
                {
                    "id": run_id,
                    "dag_id": self.pick("hot", *self.random.sample(self.ids, 2)),
                    "execution_date": self.pick(None, *(self.time() for _ in range(5))),
                    "state": self.pick(
                        *["failed", "success"] * 3, "FAILED", "running", None
                    ),
                    "run_type": self.pick("scheduled", "manual", None),
                    "start_date": self.pick(None, *[start] * 9),
                    "end_date": self.pick(None, *[end] * 9),
                }
            )
        return rows

    def catalog(self) -> list[dict]:
        return [
            {
                "dag_id": dag_id,
                "is_active": self.pick(True, True, False, None),
                "owners": self.pick("a,b", "", None),
                "last_parsed_time": self.pick(None, self.time()),
                "schedule_interval": self.pick("@daily", "@daily", "@hourly", None),
            }
            for dag_id in ["hot", "idle", *self.ids[:-5]]
        ]

    def events(self, num_rows: int = 300) -> list[dict]:
        return [
            {
                "event_id": self.pick(1, 2),
                "ts": self.pick(None, *(self.time() for _ in range(9))),
                "user_id": self.pick(None, *range(8)),
                "event_type": self.pick("view", "View", "", None),
            }
            for _ in range(num_rows)
        ]

    def pick(self, *options):
        return self.random.choice(options)

    def _values(self) -> dict:
        return {name: self.pick(*options) for name, options in VALUES.items()}

    def _object(self) -> dict:
        non_null = {
            name: value for name, value in self.record().items() if value is not None
        }
        return {
            **non_null,
            **self.pick({}, {"latitude": 1.5}, {"Name": None, "taps": {"id": [1]}}),
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        return self.random.sample(rows, len(rows))


def write_messy_tables(data_dir: Path, seed: int, **options) -> str:
    """Write all tables and return the directory path. Options go to ``MessyDataGenerator``."""
    generator = MessyDataGenerator(seed, **options)
    tables = [
        (inputs.API_PAGES, generator.request_log()),
        (inputs.FEED, generator.feed()),
        (inputs.BRONZE, generator.bronze()),
        (inputs.SILVER, generator.silver()),
        (inputs.RUNS, generator.runs()),
        (inputs.CATALOG, generator.catalog()),
        (inputs.ParquetInput("events", EVENT_SCHEMA), generator.events()),
        *_generate_retail_tables(generator),
    ]
    for table, rows in tables:
        write_parquet(Path(table.path(str(data_dir))), rows, table.schema)
    return str(data_dir)


def _generate_retail_tables(generator: MessyDataGenerator):
    """Yield related tables with a primary key, a label and a possibly null or orphaned foreign key."""
    table_specs = [
        ("region", "r_regionkey", "r_name", "r_link", 4),
        ("nation", "n_nationkey", "n_name", "n_regionkey", 8),
        ("customer", "c_custkey", "c_mktsegment", "c_nationkey", 20),
        ("orders", "o_orderkey", "o_orderstatus", "o_custkey", 50),
        ("lineitem", "l_linenumber", "l_returnflag", "l_orderkey", 200),
    ]
    num_parent_rows = 0
    for name, primary_key, label, foreign_key, num_rows in table_specs:
        schema = (
            StructType()
            .add(primary_key, LongType())
            .add(label, StringType())
            .add(foreign_key, LongType())
        )
        rows = [
            {
                primary_key: row_id,
                label: generator.pick("a", "A", None),
                foreign_key: generator.pick(None, *range(num_parent_rows + 1)),
            }
            for row_id in range(num_rows)
        ]
        num_parent_rows = num_rows
        yield inputs.ParquetInput(name, schema), rows
