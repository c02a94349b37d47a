"""Schemas, keys and merge columns of the eleven operational entities.

Every column is nullable. The nine entities that have a staging view end
with ``updated_at_timestamp``; the merges never write it, so rows inserted
by an upsert carry NULL there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "money": T.DecimalType(18, 2),
}


def _schema(spec: str) -> T.StructType:
    """Build a schema from ``"name type, name type"`` with the short type names above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


UPDATED_AT = "updated_at_timestamp"


@dataclass(frozen=True)
class Entity:
    """One operational table: its landing name, source name, key and columns."""

    name: str
    source: str
    keys: tuple[str, ...]
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def merge_columns(self) -> list[str]:
        """Columns an upsert overwrites: all but the key and the load timestamp."""
        return [c for c in self.columns if c not in self.keys and c != UPDATED_AT]


ORDERS = Entity(
    "orders", "shop_orders", ("order_id",),
    _schema("order_id string, customer_id string, order_status string, "
            "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
            "order_delivered_carrier_date timestamp_ntz, "
            "order_delivered_customer_date timestamp_ntz, "
            "order_estimated_delivery_date timestamp_ntz, updated_at_timestamp timestamp_ntz"),
)
ORDER_ITEMS = Entity(
    "order_items", "order_items", ("order_id", "order_item_id"),
    _schema("order_id string, order_item_id bigint, product_id string, seller_id string, "
            "shipping_limit_date timestamp_ntz, price money, freight_value money, "
            "updated_at_timestamp timestamp_ntz"),
)
ORDER_PAYMENTS = Entity(
    "order_payments", "order_payments", ("order_id", "payment_sequential"),
    _schema("order_id string, payment_sequential bigint, payment_type string, "
            "payment_installments bigint, payment_value money, updated_at_timestamp timestamp_ntz"),
)
ORDER_REVIEWS = Entity(
    "order_reviews", "order_reviews", ("review_id",),
    _schema("review_id string, order_id string, review_score bigint, "
            "review_comment_title string, review_comment_message string, "
            "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz, "
            "updated_at_timestamp timestamp_ntz"),
)
PRODUCTS = Entity(
    "products", "products", ("product_id",),
    _schema("product_id string, product_category_name string, product_name_lenght double, "
            "product_description_lenght double, product_photos_qty double, "
            "product_weight_g double, product_length_cm double, product_height_cm double, "
            "product_width_cm double, updated_at_timestamp timestamp_ntz"),
)
CATEGORY_TRANSLATION = Entity(
    "product_category_name_translation", "product_category_name_translation",
    ("product_category_name",),
    _schema("product_category_name string, product_category_name_english string, "
            "updated_at_timestamp timestamp_ntz"),
)
SELLERS = Entity(
    "sellers", "sellers", ("seller_id",),
    _schema("seller_id string, seller_zip_code_prefix string, seller_city string, "
            "seller_state string, updated_at_timestamp timestamp_ntz"),
)
CUSTOMERS = Entity(
    "customers", "customers", ("customer_id",),
    _schema("customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
            "customer_city string, customer_state string, updated_at_timestamp timestamp_ntz"),
)
GEOLOCATION = Entity(
    "geolocation", "geolocation", ("geolocation_zip_code_prefix",),
    _schema("geolocation_zip_code_prefix string, geolocation_lat double, "
            "geolocation_lng double, geolocation_city string, geolocation_state string, "
            "updated_at_timestamp timestamp_ntz"),
)
LEADS_QUALIFIED = Entity(
    "leads_qualified", "leads_qualified", ("mql_id",),
    _schema("mql_id string, first_contact_date date, landing_page_id string, origin string"),
)
LEADS_CLOSED = Entity(
    "leads_closed", "leads_closed", ("mql_id",),
    _schema("mql_id string, seller_id string, sdr_id string, sr_id string, "
            "won_date timestamp_ntz, business_segment string, lead_type string, "
            "lead_behaviour_profile string, has_company boolean, has_gtin boolean, "
            "average_stock string, business_type string, "
            "declared_product_catalog_size double, declared_monthly_revenue money"),
)

ALL = (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, PRODUCTS, CATEGORY_TRANSLATION,
       SELLERS, CUSTOMERS, GEOLOCATION, LEADS_QUALIFIED, LEADS_CLOSED)

# The first operational database holds the order side and the catalogue; the
# second holds customers, locations and the sales leads.
FIRST_DATABASE = (ORDERS, ORDER_ITEMS, ORDER_REVIEWS, PRODUCTS, CATEGORY_TRANSLATION,
                  SELLERS, ORDER_PAYMENTS)
SECOND_DATABASE = (CUSTOMERS, GEOLOCATION, LEADS_CLOSED, LEADS_QUALIFIED)

_BY_NAME = {e.name: e for e in ALL} | {e.source: e for e in ALL}


def entity(name: str) -> Entity:
    """Look an entity up by its landing name or its source table name."""
    return _BY_NAME[name]
