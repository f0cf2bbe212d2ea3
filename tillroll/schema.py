"""Declared schemas and constraints of the retail tables.

The tables are stored as Parquet, which enforces none of the declared keys,
mandatory columns or value rules; the integrity operators check them instead.
Every table's first column is its primary key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

CATEGORIES = "shop_categories"
STORES = "shop_stores"
EMPLOYEES = "shop_employees"
PRODUCTS = "shop_products"
CUSTOMERS = "shop_customers"
ORDERS = "shop_orders"
ORDER_ITEMS = "shop_order_items"
REVIEWS = "shop_reviews"
ITEM_FEED = "shop_item_feed"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    CATEGORIES: _struct(("category_id", T.LongType()), ("category_name", T.StringType())),
    STORES: _struct(
        ("store_id", T.LongType()),
        ("store_name", T.StringType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
    ),
    EMPLOYEES: _struct(
        ("employee_id", T.LongType()),
        ("full_name", T.StringType()),
        ("role", T.StringType()),
        ("hire_date", T.DateType()),
        ("store_id", T.LongType()),
    ),
    PRODUCTS: _struct(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("category_id", T.LongType()),
        ("price", MONEY),
        ("cost", MONEY),
        ("stock_qty", T.LongType()),
    ),
    CUSTOMERS: _struct(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("country", T.StringType()),
        ("signup_date", T.DateType()),
    ),
    ORDERS: _struct(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("store_id", T.LongType()),
        ("employee_id", T.LongType()),
        ("order_date", T.DateType()),
        ("status", T.StringType()),
        ("total_amount", MONEY),
    ),
    ORDER_ITEMS: _struct(
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.LongType()),
        ("unit_price", MONEY),
    ),
    REVIEWS: _struct(
        ("review_id", T.LongType()),
        ("product_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("rating", T.LongType()),
        ("review_date", T.DateType()),
    ),
    ITEM_FEED: _struct(
        ("batch_id", T.LongType()),
        ("arrived_at", T.TimestampType()),
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.LongType()),
        ("unit_price", MONEY),
    ),
}

# The eight tables of the retail database, parents before children.
RETAIL_TABLES: tuple[str, ...] = (
    CATEGORIES,
    STORES,
    EMPLOYEES,
    PRODUCTS,
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    REVIEWS,
)

# Columns that may hold NULL besides each table's key (which never may).
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {ORDERS: frozenset({"employee_id"})}

# Columns whose value is 0 when a writer omits them.
DEFAULTS: dict[str, dict[str, int]] = {PRODUCTS: {"stock_qty": 0}, ORDERS: {"total_amount": 0}}

# Order statuses the schema admits; anything else, case and spaces included, is a fault.
ORDER_STATUSES: tuple[str, ...] = ("completed", "cancelled", "returned")
COMPLETED = "completed"

RATING_RANGE = (1, 5)


@dataclass(frozen=True)
class Reference:
    """A foreign key: child.column must match parent's key when not NULL."""

    child: str
    column: str
    parent: str

    @property
    def parent_key(self) -> str:
        return primary_key(self.parent)


REFERENCES: tuple[Reference, ...] = (
    Reference(PRODUCTS, "category_id", CATEGORIES),
    Reference(EMPLOYEES, "store_id", STORES),
    Reference(ORDERS, "customer_id", CUSTOMERS),
    Reference(ORDERS, "store_id", STORES),
    Reference(ORDERS, "employee_id", EMPLOYEES),
    Reference(ORDER_ITEMS, "order_id", ORDERS),
    Reference(ORDER_ITEMS, "product_id", PRODUCTS),
    Reference(REVIEWS, "product_id", PRODUCTS),
    Reference(REVIEWS, "customer_id", CUSTOMERS),
)


def primary_key(table: str) -> str:
    return SCHEMAS[table].fields[0].name


def columns(table: str) -> list[str]:
    return SCHEMAS[table].fieldNames()


def mandatory_columns(table: str) -> list[str]:
    """Declared NOT NULL columns other than the key."""
    optional = OPTIONAL_COLUMNS.get(table, frozenset())
    return [c for c in columns(table)[1:] if c not in optional]


LINE_COLUMNS: tuple[str, ...] = tuple(columns(ORDER_ITEMS))
