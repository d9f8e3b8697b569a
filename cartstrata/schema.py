"""Names, columns and keys of the marketplace's tables."""

from __future__ import annotations

from dataclasses import dataclass

POSITION = "file_pos"
PERSON_ID = "customer_unique_id"
ACCOUNT_ID = "customer_id"
CATEGORY = "product_category_name"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"
ORDER_TIMES = (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT, ESTIMATED_DELIVERY)

# Review scores range from 1 to 5; scores at or below this threshold count as negative.
MAX_BAD_REVIEW_SCORE = 2

PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_photos_qty",
)


@dataclass(frozen=True)
class SourceTable:
    """Schema of a source table: its string columns and an unenforced natural key.

    ``leading`` declares the typed columns that precede the string columns. For exports, this is
    only the row's file position, which determines the first row for each key.
    """

    name: str
    key: tuple[str, ...]
    columns: tuple[str, ...]
    leading: tuple[tuple[str, str], ...] = ((POSITION, "bigint"),)

    @property
    def types(self) -> dict[str, str]:
        return dict(self.leading) | dict.fromkeys(self.columns, "string")

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())


ORDERS = SourceTable(
    "raw_orders",
    key=("order_id",),
    columns=("order_id", ACCOUNT_ID, "order_status", *ORDER_TIMES),
)
CUSTOMERS = SourceTable(
    "raw_customers",
    key=(PERSON_ID,),
    columns=(
        ACCOUNT_ID,
        PERSON_ID,
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
)
ITEMS = SourceTable(
    "raw_order_items",
    key=("order_id", "order_item_id"),
    columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
)
PRODUCTS = SourceTable(
    "raw_products",
    key=("product_id",),
    columns=("product_id", CATEGORY, *PRODUCT_MEASURES),
)
PAYMENTS = SourceTable(
    "raw_payments",
    key=("order_id", "payment_sequential"),
    columns=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
)
REVIEWS = SourceTable(
    "raw_reviews",
    key=("review_id",),
    columns=(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
)
SELLERS = SourceTable(
    "raw_sellers",
    key=("seller_id",),
    columns=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
)
GEOLOCATION = SourceTable(
    "raw_geolocation",
    key=("geolocation_zip_code_prefix",),
    columns=(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
)
TRANSLATION = SourceTable(
    "raw_translation",
    key=(CATEGORY,),
    columns=(CATEGORY, "product_category_name_english"),
)

EXPORTS = (
    ORDERS,
    CUSTOMERS,
    ITEMS,
    PRODUCTS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
    GEOLOCATION,
    TRANSLATION,
)
MART_INPUTS = (ORDERS, CUSTOMERS, ITEMS, PRODUCTS)

ORDER_UPDATES = SourceTable(
    "order_updates",
    key=("order_id", "exported_at"),
    columns=ORDERS.columns,
    leading=((POSITION, "bigint"), ("exported_at", "timestamp_ntz")),
)
LANDING_FILES = SourceTable(
    "landing_files",
    key=("file_id",),
    columns=("content",),
    leading=(
        ("file_id", "bigint"),
        ("table_name", "string"),
        ("received_at", "timestamp_ntz"),
    ),
)

MART = "dm_vendas_clientes"
REJECTED_MART = f"refused_{MART}"
MART_TYPES = {
    PERSON_ID: "string",
    "estado_cliente": "string",
    "cidade_cliente": "string",
    "total_pedidos": "int",
    "total_gasto": "double",
    "data_primeira_compra": "timestamp_ntz",
    "data_ultima_compra": "timestamp_ntz",
    "dias_desde_ultima_compra": "int",
    "avg_delivery_time_days": "double",
    "categoria_mais_comprada": "string",
}
