"""Small test datasets. All names, IDs and data quality issues are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marginmill.schemas import ALL_SOURCES

Tables = dict[str, list[tuple]]

DEFAULT_TIMESTAMP = datetime(2024, 3, 1)

OFFERS_SCHEMA = (
    "offer_id bigint, offer_date date, product_id string, segment string, discount_percent decimal(5,2), "
    "visit_count int, order_count int, units_sold int"
)
_SCHEMAS = {f"raw_{source.name}": source.raw_schema for source in ALL_SOURCES} | {
    "upload_files": "file_id bigint, source_name string, file_name string, file_text string, received_at timestamp_ntz",
    "budget_lines": (
        "budget_line_id bigint, budget_month date, category string, "
        "budget_revenue decimal(14,2), budget_profit decimal(14,2)"
    ),
    "archived_fact": (
        "order_line_id string, order_id string, date_key int, customer_key bigint, product_key bigint, "
        "region_key bigint, quantity int, unit_price decimal(12,2), unit_cost decimal(12,2), "
        "discount_percent decimal(5,2), gross_revenue decimal(14,2), discount_amount decimal(14,2), "
        "net_revenue decimal(14,2), cogs decimal(14,2), gross_profit decimal(14,2)"
    ),
    "archived_dim_keys": "member_key bigint, dim_name string, natural_id string",
    "discount_offers": OFFERS_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Decimals may be given as strings or integers."""
    columns = {}
    for position, column in enumerate(schema.split(", ")):
        name, data_type = column.split()
        values = [row[position] for row in rows]
        if data_type.startswith("decimal"):
            precision_and_scale = map(
                int, data_type.removeprefix("decimal").strip("()").split(",")
            )
            decimals = [None if value is None else Decimal(value) for value in values]
            columns[name] = pa.array(decimals, pa.decimal128(*precision_and_scale))
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def worked_example() -> Tables:
    """Return a dataset with seven order lines whose results can be verified by hand."""
    tables = {
        "raw_regions": [("reg1", "North", "Aland"), ("reg2", "South", "Aland")],
        "raw_customers": [
            (f"cus{n}", f"Customer {n}", "Retail", "2022-01-01") for n in range(1, 6)
        ],
        "raw_products": [
            ("prd1", "Lamp", "A", "60.00", "100.00"),
            ("prd2", "Bulb", "A", "10.00", "10.10"),
            ("prd3", "Rake", "B", "30.00", "50.00"),
            ("prd4", "Hose", "B", "11.00", "19.99"),
            ("prd5", "Desk", "A", "95.00", "100.00"),
        ],
        "raw_orders": [
            ("ord1", "cus1", "2023-01-31", "reg1", "web"),
            ("ord2", "cus1", "2023-02-28", "reg2", "web"),
            ("ord3", "cus2", "2023-04-15", "reg1", None),
            ("ord4", "cus3", "2024-01-07", "reg1", "store"),
            ("ord5", "cus4", "2024-01-07", "reg2", "store"),
            ("ord6", "cus2", "2024-02-29", "reg1", "web"),
        ],
        "raw_order_lines": [
            ("ln1", "ord1", "prd1", 2, "100.00", None, "60.00"),
            ("ln2", "ord1", "prd4", 3, "19.99", "12.50", "11.00"),
            ("ln3", "ord2", "prd2", 1, "10.10", "5.00", "10.00"),
            ("ln4", "ord2", "prd3", 2, "50.00", "100.00", "30.00"),
            ("ln5", "ord3", "prd5", 10, "100.00", "0.00", "95.00"),
            ("ln6", "ord4", "prd1", 1, "100.00", "10.00", "60.00"),
            ("ln7", "ord5", "prd1", 1, "112.50", "20.00", "60.00"),
        ],
    }
    return {
        name: [(*row, DEFAULT_TIMESTAMP) for row in rows]
        for name, rows in tables.items()
    }


EDGE_CASE_NAMES = (
    "Plain",
    "NA",
    "null",
    "Comma, Ltd",
    'The "Quoted" One',
    '"',
    "back\\slash\\",
    'both\\"kinds',
    "line\nbreak",
    "carriage\rreturn",
    "windows\r\nbreak",
    "\ttabbed  twice\t",
    "\n",
    "#hash",
    "Ünïcödé 字",
    "\N{GRINNING FACE}" * 100,
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
)
_BAD_DATES = (
    "2023-02-30",
    "1899-12-31",
    "2100-01-01",
    "2024-1-5",
    "2024-01-05\n",
    "tbd",
    "2024/02/29",
    "29.02.2023",
    "20240105",
    "2024-01-05 23:59:59",
    "2024-01-05 24:00:00",
)


def make_dirty_tables(seed: int = 7) -> Tables:
    """Generate dirty data with low-cardinality IDs and values, so versions, timestamps and totals often tie."""
    rng = random.Random(seed)
    timestamps = [
        datetime(2022, 1, 1),
        datetime(2022, 1, 1),
        datetime(2023, 2, 28),
        datetime(2023, 2, 28, microsecond=1),
        datetime(2023, 3, 1),
        datetime(2023, 3, 1, microsecond=1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2025, 6, 30, 23, 59, 59, 999999),
        datetime(2025, 7, 1),
    ]
    dates = [date(2020, 2, 29), date(2023, 1, 31), date(2023, 2, 28), date(2023, 3, 1)]
    dates += [date(2023, 10, 1) + timedelta(15 * step) for step in range(14)] + [
        date(2025, 1, 5),
        date(2025, 2, 9),
    ]

    def add_noise(value, *edge_cases, rate=0.05):
        return rng.choice(edge_cases) if rng.random() < rate else value

    def gen_key(prefix: str, cardinality: int):
        key = f"{prefix}{rng.randrange(cardinality)}"
        return add_noise(
            add_noise(key, f" {key.lower()} ", rate=0.2),
            None,
            " ",
            key * 11,
            f"{key}\t",
        )

    def gen_name():
        return add_noise(
            rng.choice(EDGE_CASE_NAMES),
            None,
            "  ",
            "x" * 200,
            "x" * 201,
            " padded ",
            rate=0.1,
        )

    def gen_date():
        iso_date = rng.choice(dates).isoformat()
        return add_noise(iso_date, f" {iso_date} ", None, "", *_BAD_DATES, rate=0.15)

    def gen_raw_amount():
        return add_noise(
            rng.choice(("0", "10", "10", "20", "10.105", "10.115", "30")),
            None,
            "-5.005",
            "999999999.999",
        )

    def gen_discount():
        discount = rng.choice(
            (None, "0", "0", "5", "5.005", "5.015", "10", "20", "33.333", "100")
        )
        return add_noise(discount, "-5", "150", "999.994", "999.995", "-999.995")

    def gen_quantity():
        return add_noise(
            rng.choice((1, 1, 2, 5, -1)), None, 0, 1000, 1001, 2**31 - 1, -(2**31)
        )

    def gen_category():
        return add_noise(
            rng.choice(("Tools", "Toys", "Toys")),
            "TOYS",
            " Tools ",
            None,
            "",
            "c" * 51,
            rate=0.2,
        )

    def gen_segment():
        return add_noise(
            rng.choice(("Retail", "Trade")),
            " small  TRADE",
            "o'neil-co",
            None,
            "s" * 51,
            rate=0.3,
        )

    def gen_channel():
        return rng.choice(("web", "web", "Web", " store", "Unknown", " ", None))

    def gen_extract(num_rows: int, row_factory) -> list[tuple]:
        rows = [(*row_factory(), rng.choice(timestamps)) for _ in range(num_rows)]
        return rows + rng.choices(rows, k=num_rows // 10)

    def gen_money():
        return add_noise(
            rng.choice(("0", "10", "10.02", "10.03", "20")), None, "-9999999999.99"
        )

    def gen_archived_row() -> tuple:
        date_key = rng.choice(
            (20210228, 20210229, 18991231, 20991231, 2021011, -2021011, None)
        )
        surrogate_keys = [add_noise(rng.randrange(8), None) for _ in range(3)]
        pricing = (
            gen_quantity(),
            gen_money(),
            gen_money(),
            rng.choice(("0", "0.25", "50", None)),
        )
        return (
            gen_key("L", 50),
            gen_key("O", 9),
            date_key,
            *surrogate_keys,
            *pricing,
            *[gen_money() for _ in range(5)],
        )

    def gen_order_line() -> tuple:
        return (
            gen_key("L", 900),
            gen_key("O", 125),
            gen_key("P", 26),
            gen_quantity(),
            gen_raw_amount(),
            gen_discount(),
            gen_raw_amount(),
        )

    return {
        "raw_regions": gen_extract(
            24, lambda: (gen_key("R", 6), gen_name(), gen_name())
        ),
        "raw_products": gen_extract(
            90,
            lambda: (
                gen_key("P", 25),
                gen_name(),
                gen_category(),
                gen_raw_amount(),
                gen_raw_amount(),
            ),
        ),
        "raw_customers": gen_extract(
            200, lambda: (gen_key("C", 50), gen_name(), gen_segment(), gen_date())
        ),
        "raw_orders": gen_extract(
            400,
            lambda: (
                gen_key("O", 120),
                gen_key("C", 52),
                gen_date(),
                gen_key("R", 7),
                gen_channel(),
            ),
        ),
        "raw_order_lines": gen_extract(1500, gen_order_line),
        "raw_discounts": gen_extract(
            300,
            lambda: (
                gen_key("D", 200),
                gen_key("L", 300),
                gen_category(),
                gen_raw_amount(),
            ),
        ),
        "budget_lines": [
            (
                n,
                add_noise(rng.choice(dates), None),
                gen_category(),
                gen_money(),
                gen_money(),
            )
            for n in range(40)
        ],
        "archived_fact": [gen_archived_row() for _ in range(80)],
        "archived_dim_keys": [
            (
                add_noise(rng.randrange(7), None, rate=0.2),
                rng.choice(("customer", "product", "region")),
                gen_key("N", 9),
            )
            for _ in range(30)
        ],
    }
