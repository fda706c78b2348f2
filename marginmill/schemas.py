"""Source schemas for the order system: columns, types, size limits and defaults."""

from collections.abc import Collection
from dataclasses import dataclass
from enum import Enum, auto

RECEIVED_AT = "received_at"
TIMES_RECEIVED = "times_received"


class Kind(Enum):
    """A column's logical type, which determines how its values are cleaned and validated."""

    ID = auto()
    TEXT = auto()
    DATE = auto()
    QUANTITY = auto()
    AMOUNT = auto()


@dataclass(frozen=True)
class Field:
    """A source column. ``size`` is the maximum length of a string, or the decimal precision of an amount."""

    name: str
    kind: Kind
    size: int | None = None
    raw_type: str = "string"
    default: str | None = None
    public: bool = True

    @property
    def whole_digits(self) -> int:
        """The maximum number of digits before the decimal point."""
        return 10 if self.kind is Kind.QUANTITY else self.size - 2

    @property
    def staged_type(self) -> str:
        types = {
            Kind.DATE: "date",
            Kind.QUANTITY: "int",
            Kind.AMOUNT: f"decimal({self.size},2)",
        }
        return types.get(self.kind, "string")


@dataclass(frozen=True)
class Source:
    """The schema of an order system extract. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def public(self) -> "Source":
        """This source with only its public fields, which are required in every file and exported downstream."""
        return Source(self.name, tuple(field for field in self.fields if field.public))

    def missing_from(self, actual_columns: Collection[str]) -> list[str]:
        """Return the required columns missing from ``actual_columns``."""
        return [name for name in self.public.columns if name not in actual_columns]

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def raw_schema(self) -> str:
        columns = ", ".join(f"{field.name} {field.raw_type}" for field in self.fields)
        return f"{columns}, {RECEIVED_AT} timestamp_ntz"

    @property
    def clean_schema(self) -> str:
        return ", ".join(f"{field.name} {field.staged_type}" for field in self.fields)

    @property
    def staged_schema(self) -> str:
        return (
            f"{self.clean_schema}, {RECEIVED_AT} timestamp_ntz, {TIMES_RECEIVED} bigint"
        )


def _id_field(name: str) -> Field:
    return Field(name, Kind.ID, 20)


def _money_field(name: str) -> Field:
    return Field(name, Kind.AMOUNT, 12, "decimal(12,3)")


REGIONS = Source(
    "regions",
    (
        _id_field("region_id"),
        Field("region_name", Kind.TEXT, 100),
        Field("country", Kind.TEXT, 100),
    ),
)
PRODUCTS = Source(
    "products",
    (
        _id_field("product_id"),
        Field("product_name", Kind.TEXT, 200),
        Field("category", Kind.TEXT, 50),
        _money_field("unit_cost"),
        _money_field("unit_price"),
    ),
)
CUSTOMERS = Source(
    "customers",
    (
        _id_field("customer_id"),
        Field("customer_name", Kind.TEXT, 200),
        Field("segment", Kind.TEXT, 50),
        Field("join_date", Kind.DATE),
    ),
)
ORDERS = Source(
    "orders",
    (
        _id_field("order_id"),
        _id_field("customer_id"),
        Field("order_date", Kind.DATE),
        _id_field("region_id"),
        Field("channel", Kind.TEXT, default="Unknown", public=False),
    ),
)
ORDER_LINES = Source(
    "order_lines",
    (
        _id_field("order_line_id"),
        _id_field("order_id"),
        _id_field("product_id"),
        Field("quantity", Kind.QUANTITY, raw_type="int"),
        _money_field("unit_price"),
        Field("discount_percent", Kind.AMOUNT, 5, "decimal(6,3)", default="0"),
        _money_field("unit_cost"),
    ),
)
DISCOUNTS = Source(
    "discounts",
    (
        _id_field("discount_id"),
        _id_field("order_line_id"),
        Field("discount_type", Kind.TEXT, 50),
        _money_field("discount_amount"),
    ),
)

# The sources that the warehouse is built from; discounts only enrich reports.
WAREHOUSE_SOURCES = (REGIONS, PRODUCTS, CUSTOMERS, ORDERS, ORDER_LINES)
ALL_SOURCES = (*WAREHOUSE_SOURCES, DISCOUNTS)

# (child, parent) pairs: the child's foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    (ORDERS, CUSTOMERS),
    (ORDERS, REGIONS),
    (ORDER_LINES, ORDERS),
    (ORDER_LINES, PRODUCTS),
)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension built from a master data source, with a surrogate key."""

    name: str
    source: Source

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"


CUSTOMER_DIM = Dimension("customer", CUSTOMERS)
PRODUCT_DIM = Dimension("product", PRODUCTS)
REGION_DIM = Dimension("region", REGIONS)
DIMENSIONS = (CUSTOMER_DIM, PRODUCT_DIM, REGION_DIM)
