"""Marketplace table definitions: columns, types, defaults and constraints.

Parquet does not enforce constraints, so they are declared once here and the load jobs derive
their casts and validation from these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIMESTAMP_TYPE = TimestampNTZType()
MONEY_TYPE = DecimalType(10, 2)

# Allowed values for the categorical columns.
CATEGORIES = (
    "coins",
    "watches",
    "antiques",
    "vinyl_records",
    "models",
    "stamps",
    "art",
    "books",
    "toys",
    "sports_memorabilia",
    "other",
)
CONDITIONS = ("new", "like_new", "good", "fair", "poor")
LISTING_STATUSES = ("active", "sold", "archived")
PURCHASE_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")

# Purchase statuses that count as a sale.
SALE_STATUSES = ("paid", "shipped", "delivered")

# Default for timestamp columns: the time the feed record was received.
LOAD_TIME_COLUMN = "received_at"

# In a column with a default, this exact string means the source omitted the column.
DEFAULT_SENTINEL = "DEFAULT"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `default` is a SQL expression over the feed record; `parent` names the referenced table.
    """

    name: str
    data_type: DataType
    required: bool = True
    max_length: int | None = None
    default: str | None = None
    unique: bool = False
    parent: str | None = None


class CheckKind(Enum):
    DOMAIN = "domain"
    TIME_ORDER = "time_order"
    SELF_DEALING = "self_dealing"


@dataclass(frozen=True)
class Check:
    """A named row-level SQL check constraint. It fails only when false; null passes."""

    name: str
    kind: CheckKind
    condition: str


@dataclass(frozen=True)
class Table:
    """A table definition and its source feed. The first field is the generated primary key."""

    name: str
    feed: str
    fields: tuple[Field, ...]
    checks: tuple[Check, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def inputs(self) -> tuple[Field, ...]:
        """The fields supplied by the feed: all except the primary key."""
        return self.fields[1:]

    @property
    def foreign_keys(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.parent)

    @property
    def parents(self) -> set[str]:
        return {field.parent for field in self.foreign_keys}

    @property
    def unique_fields(self) -> tuple[Field, ...]:
        """The fields with a unique constraint, excluding the primary key."""
        return tuple(field for field in self.inputs if field.unique)

    @property
    def schema(self) -> StructType:
        return _build_schema(**{field.name: field.data_type for field in self.fields})

    @property
    def feed_schema(self) -> StructType:
        """The feed schema: ingestion metadata, then the input fields with non-keys as strings."""
        input_types = {
            field.name: ID if field.parent else TEXT for field in self.inputs
        }
        return _build_schema(
            line_id=ID, batch_id=ID, received_at=TIMESTAMP_TYPE, **input_types
        )

    @property
    def sent_schema(self) -> StructType:
        """The feed's read schema: `feed_schema` plus the primary key, in case the source sends it.

        When a file lacks a column, Spark's reader fills it with the column's existence default,
        or null if there is none. Files in the same directory can therefore have different columns.
        """
        default_metadata = {"EXISTS_DEFAULT": f"'{DEFAULT_SENTINEL}'"}
        column_metadata = {
            field.name: default_metadata for field in self.inputs if field.default
        }
        schema = StructType()
        for column in self.feed_schema:
            schema.add(
                column.name, column.dataType, metadata=column_metadata.get(column.name)
            )
        return schema.add(self.key, ID)


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _get_column_types(table: Table) -> dict[str, DataType]:
    return {field.name: field.data_type for field in table.fields}


def is_one_of(column: str, values: tuple[str, ...]) -> str:
    """Build a SQL IN predicate that checks `column` against the allowed `values`."""
    quoted_values = ", ".join(f"'{value}'" for value in values)
    return f"{column} IN ({quoted_values})"


def _domain_check(table: str, column: str, values: tuple[str, ...]) -> Check:
    return Check(f"check_{table}_{column}", CheckKind.DOMAIN, is_one_of(column, values))


def _time_order_check(table: str, end_col: str, start_col: str) -> Check:
    return Check(
        f"check_{table}_{end_col}", CheckKind.TIME_ORDER, f"{end_col} >= {start_col}"
    )


USERS = Table(
    name="users",
    feed="user_feed",
    fields=(
        Field("user_id", ID),
        Field("email", TEXT, max_length=255, unique=True),
        Field("name", TEXT, max_length=255),
        Field("phone", TEXT, max_length=10, unique=True),
        Field("rating", DecimalType(2, 1), default="0"),
        Field("created_at", TIMESTAMP_TYPE, default=LOAD_TIME_COLUMN),
        Field("updated_at", TIMESTAMP_TYPE, required=False),
    ),
    checks=(_time_order_check("users", "updated_at", "created_at"),),
)

PRODUCTS = Table(
    name="products",
    feed="product_feed",
    fields=(
        Field("product_id", ID),
        Field("seller_id", ID, parent="users"),
        Field("category", TEXT, max_length=30),
        Field("title", TEXT, max_length=255),
        Field("description", TEXT, required=False),
        Field("price", MONEY_TYPE, default="0"),
        Field("condition", TEXT, max_length=10),
        Field("status", TEXT, max_length=10, default="'active'"),
        Field("created_at", TIMESTAMP_TYPE, default=LOAD_TIME_COLUMN),
        Field("updated_at", TIMESTAMP_TYPE, required=False),
        Field("valid_from", TIMESTAMP_TYPE, default=LOAD_TIME_COLUMN),
        Field("valid_to", TIMESTAMP_TYPE, required=False),
        Field("is_current", BooleanType(), default="true"),
    ),
    checks=(
        _domain_check("products", "category", CATEGORIES),
        _domain_check("products", "condition", CONDITIONS),
        _domain_check("products", "status", LISTING_STATUSES),
        _time_order_check("products", "updated_at", "created_at"),
        _time_order_check("products", "valid_to", "valid_from"),
    ),
)

PURCHASES = Table(
    name="purchases",
    feed="purchase_feed",
    fields=(
        Field("purchase_id", ID),
        Field("product_id", ID, parent="products"),
        Field("buyer_id", ID, parent="users"),
        Field("seller_id", ID, parent="users"),
        Field("amount", MONEY_TYPE, default="0"),
        Field("status", TEXT, max_length=10, default="'pending'"),
        Field("created_at", TIMESTAMP_TYPE, default=LOAD_TIME_COLUMN),
        Field("paid_at", TIMESTAMP_TYPE, required=False),
        Field("delivered_at", TIMESTAMP_TYPE, required=False),
    ),
    checks=(
        _domain_check("purchases", "status", PURCHASE_STATUSES),
        _time_order_check("purchases", "paid_at", "created_at"),
        _time_order_check("purchases", "delivered_at", "created_at"),
        Check(
            "check_buyer_and_seller_id", CheckKind.SELF_DEALING, "buyer_id != seller_id"
        ),
    ),
)

PAYMENTS = Table(
    name="payments",
    feed="payment_feed",
    fields=(
        Field("payment_id", ID),
        Field("purchase_id", ID, parent="purchases"),
        Field("amount", MONEY_TYPE, default="0"),
        Field("method", TEXT, max_length=20),
        Field("status", TEXT, max_length=10, default="'pending'"),
        Field("created_at", TIMESTAMP_TYPE, default=LOAD_TIME_COLUMN),
    ),
    checks=(_domain_check("payments", "status", PAYMENT_STATUSES),),
)

REVIEWS = Table(
    name="reviews",
    feed="review_feed",
    fields=(
        Field("review_id", ID),
        Field("purchase_id", ID, parent="purchases"),
        Field("reviewer_id", ID, parent="users"),
        Field("reviewed_id", ID, parent="users"),
        Field("rating", ShortType(), default="0"),
        Field("comment", TEXT, required=False),
        Field("created_at", TIMESTAMP_TYPE, default=LOAD_TIME_COLUMN),
    ),
)

# In dependency order: every table comes after its parents.
TABLES = {
    table.name: table for table in (USERS, PRODUCTS, PURCHASES, PAYMENTS, REVIEWS)
}

CHANGE_LOGS = {
    "product_changes": _build_schema(
        change_id=ID,
        product_id=ID,
        price=MONEY_TYPE,
        condition=TEXT,
        status=TEXT,
        changed_at=TIMESTAMP_TYPE,
        received_at=TIMESTAMP_TYPE,
    ),
    "purchase_changes": _build_schema(
        change_id=ID,
        purchase_id=ID,
        status=TEXT,
        changed_at=TIMESTAMP_TYPE,
        received_at=TIMESTAMP_TYPE,
    ),
}

# Dumps hold typed but unvalidated rows with their own primary keys. The last covers two tables.
DUMPS = {
    "user_dump": _build_schema(line_id=ID, **_get_column_types(USERS)),
    "product_dump": _build_schema(line_id=ID, **_get_column_types(PRODUCTS)),
    "purchase_dump": _build_schema(line_id=ID, **_get_column_types(PURCHASES)),
    "payment_review_dump": _build_schema(
        line_id=ID,
        is_review=BooleanType(),
        **_get_column_types(PAYMENTS) | _get_column_types(REVIEWS),
    ),
}

# Declared schemas for every dataset a job can read.
SCHEMAS = {
    **{table.name: table.schema for table in TABLES.values()},
    **{table.feed: table.feed_schema for table in TABLES.values()},
    **CHANGE_LOGS,
    **DUMPS,
}
READ_SCHEMAS = SCHEMAS | {table.feed: table.sent_schema for table in TABLES.values()}
