"""Schema definitions for every feed and CORE table.

Schemas are never inferred from data: readers, validators and writers all use these definitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

STRING = "string"
INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP_NTZ = "timestamp_ntz"
MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition: name, ordered columns with their Spark types, and key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column not in self.key]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )


@dataclass(frozen=True, eq=False)
class Feed(TableSpec):
    """A CSV export from the marketplace. Its fields map to ``columns`` by position."""

    staged_as: str | None = None

    @property
    def file_name(self) -> str:
        """The only file name accepted for this feed."""
        return f"{self.name}.csv"

    @property
    def staged(self) -> TableSpec:
        """The STG table, which holds one full snapshot of the feed per load date."""
        if self.staged_as is None:
            raise ValueError(f"the {self.name} feed has no staging table")
        return TableSpec(
            self.staged_as,
            {**self.columns, "ingest_date": DATE},
            (*self.key, "ingest_date"),
        )


# Feed schemas: field names and types in file order, and their record keys.
ORDERS = Feed(
    "orders",
    {
        "order_id": STRING,
        "customer_id": STRING,
        "order_status": STRING,
        "order_purchase_ts": TIMESTAMP_NTZ,
        "order_approved_at": TIMESTAMP_NTZ,
        "order_delivered_carrier_date": TIMESTAMP_NTZ,
        "order_delivered_customer_date": TIMESTAMP_NTZ,
        "order_estimated_delivery_date": DATE,
    },
    key=("order_id",),
    staged_as="stg_orders",
)
ORDER_ITEMS = Feed(
    "order_items",
    {
        "order_id": STRING,
        "order_item_id": INT,
        "product_id": STRING,
        "seller_id": STRING,
        "shipping_limit_date": TIMESTAMP_NTZ,
        "price": MONEY,
        "freight_value": MONEY,
    },
    key=("order_id", "order_item_id"),
    staged_as="stg_order_items",
)
PAYMENTS = Feed(
    "payments",
    {
        "order_id": STRING,
        "payment_sequential": INT,
        "payment_type": STRING,
        "payment_installments": INT,
        "payment_value": MONEY,
    },
    key=("order_id", "payment_sequential"),
    staged_as="stg_order_payments",
)
CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": STRING,
        "customer_unique_id": STRING,
        "customer_zip_code_prefix": STRING,
        "customer_city": STRING,
        "customer_state": STRING,
    },
    key=("customer_id",),
    staged_as="stg_customers",
)
PRODUCTS = Feed(
    "products",
    {
        "product_id": STRING,
        "product_category_name": STRING,
        "product_name_lenght": INT,
        "product_description_lenght": INT,
        "product_photos_qty": INT,
        "product_weight_g": INT,
        "product_length_cm": INT,
        "product_height_cm": INT,
        "product_width_cm": INT,
    },
    key=("product_id",),
    staged_as="stg_products",
)
SELLERS = Feed(
    "sellers",
    {
        "seller_id": STRING,
        "seller_zip_code_prefix": STRING,
        "seller_city": STRING,
        "seller_state": STRING,
    },
    key=("seller_id",),
    staged_as="stg_sellers",
)
REVIEWS = Feed(
    "reviews",
    {
        "review_id": STRING,
        "order_id": STRING,
        "review_score": INT,
        "review_comment_title": STRING,
        "review_comment_message": STRING,
        "review_creation_date": TIMESTAMP_NTZ,
        "review_answer_timestamp": TIMESTAMP_NTZ,
    },
    key=("review_id", "order_id"),
    staged_as="stg_order_reviews",
)
CATEGORY_TRANSLATION = Feed(
    "category_translation",
    {"product_category_name": STRING, "product_category_name_english": STRING},
    key=("product_category_name",),
    staged_as="stg_category_translation",
)
GEOLOCATION = Feed(
    "geolocation",
    {
        "zip_code_prefix": STRING,
        "lat": STRING,
        "lng": STRING,
        "city": STRING,
        "state": STRING,
    },
)

STAGED_FEEDS = (
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    REVIEWS,
    CATEGORY_TRANSLATION,
)
FEEDS = (*STAGED_FEEDS, GEOLOCATION)
FEED_BY_NAME = {feed.name: feed for feed in FEEDS}

# CORE table schemas: column names and types in storage order, and their business keys.
_AUDIT_COLUMNS = {"src_ingest_date": DATE, "load_dttm": "timestamp"}

DIM_PRODUCT = TableSpec(
    "dim_product",
    {"product_sk": BIGINT, **PRODUCTS.columns, **_AUDIT_COLUMNS},
    PRODUCTS.key,
)
DIM_SELLER = TableSpec(
    "dim_seller",
    {"seller_sk": BIGINT, **SELLERS.columns, **_AUDIT_COLUMNS},
    SELLERS.key,
)
DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    {
        "customer_id": STRING,
        "customer_unique_id": STRING,
        "customer_city": STRING,
        "customer_state": STRING,
    },
    CUSTOMERS.key,
)
DIM_PRODUCTS = TableSpec(
    "dim_products",
    {"product_id": STRING, "product_category_name": STRING},
    PRODUCTS.key,
)
DIM_LOCATION = TableSpec(
    "dim_location",
    {
        "zip_code_prefix": STRING,
        "city": STRING,
        "state": STRING,
        "points_cnt": BIGINT,
        "lat": DOUBLE,
        "lng": DOUBLE,
    },
    ("zip_code_prefix",),
)
FACT_ORDERS = TableSpec(
    "fact_orders",
    {
        "order_id": STRING,
        "customer_id": STRING,
        "order_purchase_date": DATE,
        "order_status": STRING,
        "items_cnt": INT,
        "items_gross": MONEY,
        "freight_sum": MONEY,
        "payments_sum": MONEY,
        "main_payment_type": STRING,
        "max_installments": INT,
    },
    ORDERS.key,
)
FACT_ORDER_ITEMS = TableSpec(
    "fact_order_items",
    {
        "order_id": STRING,
        "order_item_id": INT,
        "product_sk": BIGINT,
        "seller_sk": BIGINT,
        "product_id": STRING,
        "seller_id": STRING,
        "customer_id": STRING,
        "order_status": STRING,
        "order_purchase_date": DATE,
        "price": MONEY,
        "freight_value": MONEY,
    },
    ORDER_ITEMS.key,
)
