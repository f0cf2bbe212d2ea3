"""Building constraint-clean retail datasets of any size from a seed.

Each table is a distributed job keyed by row ids, so nothing passes through
the Spark driver and the same seed gives the same rows at any partitioning. The
distributions follow the retail seeding rules: a few products per category
priced 1.3 to 2.5 times cost, three to six employees per store, buyers
skewed by a squared uniform weight, one to five distinct products per order
at list price, and review ratings leaning high.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.money import line_amount
from tillroll.functions.random import categorical, pick, uniform, uniform_date, uniform_int
from tillroll.operators.ranking import with_position, with_prefix_sum
from tillroll.operators.sampling import (
    sample_distinct_per_row,
    sample_group_member,
    sample_weighted,
)

DEFAULT_SEED = 42
START = dt.date(2023, 1, 1)
END = dt.date(2026, 8, 1)
HIRING_START = dt.date(2020, 1, 1)

# Employee roles of a store.
ROLES = ("Sales Associate", "Store Manager", "Support Specialist", "Cashier")
# Order statuses and their probabilities.
STATUSES = ("completed", "cancelled", "returned")
STATUS_WEIGHTS = (0.88, 0.07, 0.05)
# Review ratings and their probabilities.
RATINGS = (5, 4, 3, 2, 1)
RATING_WEIGHTS = (0.40, 0.30, 0.15, 0.10, 0.05)

# Word lists for generated names.
ADJECTIVES = (
    "Alpine", "Bright", "Classic", "Daily", "Essential", "Fresh", "Golden", "Handy",
    "Lunar", "Modern", "Nordic", "Prime", "Rapid", "Simple", "Urban", "Vivid",
)
NOUNS = (
    "Backpack", "Blender", "Candle", "Desk Lamp", "Drill", "Headset", "Jacket", "Kettle",
    "Lantern", "Mug", "Notebook", "Pillow", "Scarf", "Skillet", "Speaker", "Tent",
)
FIRST_NAMES = (
    "Ada", "Bruno", "Chiara", "Dmitri", "Elena", "Farid", "Greta", "Hiro", "Ines", "Jonas",
    "Kofi", "Lena", "Mateo", "Nadia", "Oskar", "Priya", "Quinn", "Rosa", "Sven", "Tariq",
)
LAST_NAMES = (
    "Almeida", "Berg", "Costa", "Dubois", "Eriksen", "Fischer", "Garcia", "Haddad", "Ivanova",
    "Jansen", "Kowalski", "Larsen", "Moreau", "Novak", "Okafor", "Petrov", "Rossi", "Silva",
)
COUNTRIES = (
    "Australia", "Brazil", "Canada", "Denmark", "France", "Germany", "India", "Japan",
    "Norway", "Spain",
)


def _date(d: dt.date):
    return F.lit(d).cast("date")


def generate_products(categories: DataFrame, per_category: int = 5, seed: int = DEFAULT_SEED):
    """per_category products for each distinct category_id, ids 1, 2, ... by category then slot."""
    cats = with_position(
        categories.select("category_id").distinct(), [F.col("category_id").asc()], "_cat_pos"
    )
    slots = cats.withColumn("_slot", F.explode(F.sequence(F.lit(1), F.lit(per_category))))
    pid = (F.col("_cat_pos") * per_category + F.col("_slot")).cast("long")
    keyed = slots.withColumn("product_id", pid)
    cost = F.round(F.lit(5.0) + uniform(seed, "product-cost", "product_id") * 145.0, 2)
    factor = F.lit(1.3) + uniform(seed, "product-markup", "product_id") * 1.2
    cost_dec = cost.cast(S.MONEY)
    price = F.round(cost_dec.cast("double") * factor, 2).cast(S.MONEY)
    name = F.concat_ws(
        " ",
        pick(uniform(seed, "product-adjective", "product_id"), ADJECTIVES),
        pick(uniform(seed, "product-noun", "product_id"), NOUNS),
    )
    return keyed.select(
        "product_id",
        name.alias("product_name"),
        F.col("category_id").cast("long"),
        price.alias("price"),
        cost_dec.alias("cost"),
        uniform_int(seed, "product-stock", 0, 500, "product_id").alias("stock_qty"),
    )


def generate_employees(stores: DataFrame, lo: int = 3, hi: int = 6, seed: int = DEFAULT_SEED):
    """lo..hi employees per store, ids 1, 2, ... by store_id."""
    counts = stores.select("store_id").distinct().withColumn(
        "_n", uniform_int(seed, "staff-count", lo, hi, "store_id")
    )
    offsets = with_prefix_sum(counts, [F.col("store_id").asc()], "_n", "_before")
    staff = offsets.withColumn("_slot", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    keyed = staff.withColumn("employee_id", (F.col("_before") + F.col("_slot")).cast("long"))
    name = F.concat_ws(
        " ",
        pick(uniform(seed, "staff-first", "employee_id"), FIRST_NAMES),
        pick(uniform(seed, "staff-last", "employee_id"), LAST_NAMES),
    )
    return keyed.select(
        "employee_id",
        name.alias("full_name"),
        pick(uniform(seed, "staff-role", "employee_id"), ROLES).alias("role"),
        uniform_date(seed, "staff-hired", _date(HIRING_START), _date(END), "employee_id").alias(
            "hire_date"
        ),
        F.col("store_id").cast("long"),
    )


def generate_customers(spark: SparkSession, n: int = 500, seed: int = DEFAULT_SEED):
    """n customers with ids 1..n; the id inside the email keeps emails unique."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    first = pick(uniform(seed, "customer-first", "customer_id"), FIRST_NAMES)
    last = pick(uniform(seed, "customer-last", "customer_id"), LAST_NAMES)
    with_names = ids.withColumn("first_name", first).withColumn("last_name", last)
    email = F.format_string(
        "%s.%s%d@example.com", F.lower("first_name"), F.lower("last_name"), F.col("customer_id")
    )
    return with_names.select(
        "customer_id",
        "first_name",
        "last_name",
        email.alias("email"),
        pick(uniform(seed, "customer-country", "customer_id"), COUNTRIES).alias("country"),
        uniform_date(seed, "customer-signup", _date(START), _date(END), "customer_id").alias(
            "signup_date"
        ),
    )


def generate_orders(
    customers: DataFrame,
    stores: DataFrame,
    employees: DataFrame,
    products: DataFrame,
    n: int = 3000,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """n orders and their lines; totals equal the rounded sum of the lines."""
    spark = customers.sparkSession
    weighted = customers.select("customer_id", "signup_date").withColumn(
        "_w", F.pow(uniform(seed, "buyer-weight", "customer_id"), 2)
    )
    draws = spark.range(1, n + 1).withColumnRenamed("id", "order_id")
    buyers = sample_weighted(weighted, "customer_id", "_w", draws, "order_id", seed, "buyer")
    first_day = F.greatest(F.col("signup_date"), _date(START))
    dated = buyers.withColumn(
        "order_date", uniform_date(seed, "order-date", first_day, _date(END), "order_id")
    )
    numbered_stores = with_position(
        stores.select("store_id").distinct(), [F.col("store_id").asc()], "_store_pos"
    )
    n_stores = numbered_stores.count()
    placed = dated.withColumn(
        "_store_pos", F.floor(uniform(seed, "order-store", "order_id") * float(n_stores)).cast("long")
    ).join(numbered_stores, "_store_pos").drop("_store_pos")
    staffed = sample_group_member(
        placed, employees, "store_id", "employee_id", "order_id", seed, "order-employee"
    )
    # Lines and totals both read the drawn orders: cut the lineage once so the
    # weighted draw and the joins above run a single time.
    orders = staffed.withColumn(
        "status", categorical(uniform(seed, "order-status", "order_id"), STATUSES, STATUS_WEIGHTS)
    ).checkpoint()

    # Basket sizes follow from each order's own draw, so line ids (1, 2, ...
    # in order_id order) come from a prefix sum over the orders alone.
    n_products = products.select("product_id").distinct().count()
    size = F.least(uniform_int(seed, "basket-size", 1, 5, "order_id"), F.lit(n_products))
    offsets = with_prefix_sum(
        orders.select("order_id", size.alias("_lines")), [F.col("order_id").asc()], "_lines", "_before"
    )
    baskets = sample_distinct_per_row(
        offsets.select("order_id", "_before"),
        products.select("product_id", "price"),
        "product_id",
        size,
        "order_id",
        seed,
        "basket",
        max_k=5,
    )
    lines = baskets.select(
        (F.col("_before") + F.col("pick_no")).cast("long").alias("order_item_id"),
        F.col("order_id").cast("long"),
        F.col("product_id").cast("long"),
        uniform_int(seed, "line-quantity", 1, 4, "order_id", "pick_no").alias("quantity"),
        F.col("price").alias("unit_price"),
    )
    lines = lines.checkpoint()
    totals = lines.groupBy("order_id").agg(F.sum(line_amount()).alias("_total"))
    orders = orders.join(totals, "order_id", "left").select(
        F.col("order_id").cast("long"),
        F.col("customer_id").cast("long"),
        F.col("store_id").cast("long"),
        F.col("employee_id").cast("long"),
        "order_date",
        "status",
        F.coalesce(F.col("_total"), F.lit(0)).cast(S.MONEY).alias("total_amount"),
    )
    return orders, lines


def generate_reviews(
    customers: DataFrame, products: DataFrame, n: int = 1800, seed: int = DEFAULT_SEED
) -> DataFrame:
    """n reviews with uniform customer, product and date, unrelated to purchases."""
    spark = customers.sparkSession
    who = with_position(customers.select("customer_id").distinct(), [F.col("customer_id").asc()], "_c")
    what = with_position(products.select("product_id").distinct(), [F.col("product_id").asc()], "_p")
    n_customers, n_products = who.count(), what.count()
    ids = spark.range(1, n + 1).withColumnRenamed("id", "review_id")
    drawn = ids.withColumn(
        "_c", F.floor(uniform(seed, "review-customer", "review_id") * float(n_customers)).cast("long")
    ).withColumn(
        "_p", F.floor(uniform(seed, "review-product", "review_id") * float(n_products)).cast("long")
    )
    rated = drawn.join(who, "_c").join(what, "_p")
    return rated.select(
        F.col("review_id").cast("long"),
        F.col("product_id").cast("long"),
        F.col("customer_id").cast("long"),
        categorical(uniform(seed, "review-rating", "review_id"), RATINGS, RATING_WEIGHTS)
        .cast("long")
        .alias("rating"),
        uniform_date(seed, "review-date", _date(START), _date(END), "review_id").alias(
            "review_date"
        ),
    )


def generate_tables(
    categories: DataFrame,
    stores: DataFrame,
    customers: int,
    orders: int,
    reviews: int,
    per_category: int = 5,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """All eight tables; categories and stores are taken as given."""
    spark = categories.sparkSession
    prods = generate_products(categories, per_category, seed)
    staff = generate_employees(stores, seed=seed)
    people = generate_customers(spark, customers, seed)
    order_rows, lines = generate_orders(people, stores, staff, prods, orders, seed)
    return {
        S.CATEGORIES: categories.select(*S.columns(S.CATEGORIES)),
        S.STORES: stores.select(*S.columns(S.STORES)),
        S.EMPLOYEES: staff,
        S.PRODUCTS: prods,
        S.CUSTOMERS: people,
        S.ORDERS: order_rows,
        S.ORDER_ITEMS: lines,
        S.REVIEWS: generate_reviews(people, prods, reviews, seed),
    }


def generate_dataset(
    wh,
    categories: DataFrame,
    stores: DataFrame,
    customers: int,
    orders: int,
    reviews: int,
    per_category: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generates, validates and publishes the eight tables as one version.

    Returns (table_name, row_count) of what was written. Nothing is published
    when a constraint is violated; no stock or total maintenance runs.
    """
    from tillroll.plans.publishing import load_dataset

    tables = generate_tables(categories, stores, customers, orders, reviews, per_category, seed)
    parts = {t: [wh.write_part(t, df)] for t, df in tables.items()}
    written = {t: wh.read_parts(t, p) for t, p in parts.items()}
    violations, version = load_dataset(wh, written, parts)
    if version is None:
        first = violations.first()
        raise RuntimeError(f"generated data violates a constraint: {first}")
    counts = None
    for table in S.RETAIL_TABLES:
        counted = wh.read(table, version).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count"
        )
        counts = counted if counts is None else counts.unionByName(counted)
    return counts
