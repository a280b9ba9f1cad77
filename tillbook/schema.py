"""Schemas of the store's three tables, with the constraints that every loaded row must meet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, VarcharType


@dataclass(frozen=True)
class Field:
    """A column definition. The default applies when the column is omitted, never to an explicit null."""

    name: str
    data_type: DataType
    required: bool = True
    default: int | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, VarcharType)

    @property
    def stored_type(self) -> str:
        """Return the SQL type used for storage.

        Text is stored as `string`: with `varchar`, Spark would fail a whole insert on one overlong value
        and trim padded values.
        """
        return "string" if self.is_text else self.data_type.simpleString()

    @property
    def ddl(self) -> str:
        default_clause = "" if self.default is None else f" DEFAULT {self.default}"
        return f"{self.name} {self.stored_type}{default_clause}"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first field is the primary key, and the table has a foreign key to each parent."""

    name: str
    fields: tuple[Field, ...]
    parents: tuple[TableSpec, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", VarcharType(10)),
        Field("name", VarcharType(50)),
        Field("city", VarcharType(50)),
        Field("city_tier", IntegerType()),
        Field("signup_date", DateType()),
        Field("acquisition_source", VarcharType(20)),
    ),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", VarcharType(10)),
        Field("product_name", VarcharType(100)),
        Field("category", VarcharType(30)),
        Field("price", DecimalType(10, 2)),
    ),
)

ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", VarcharType(10)),
        Field("customer_id", VarcharType(10)),
        Field("product_id", VarcharType(10)),
        Field("order_date", DateType()),
        Field("quantity", IntegerType()),
        Field("discount_pct", IntegerType(), required=False),
        Field("payment_method", VarcharType(10)),
        Field("rating", IntegerType(), required=False),
        Field("returned", IntegerType(), default=0),
    ),
    parents=(CUSTOMERS, PRODUCTS),
)

STORE_TABLES = (CUSTOMERS, PRODUCTS, ORDERS)

LOYALTY_TIER = Field("loyalty_tier", VarcharType(10), required=False)
