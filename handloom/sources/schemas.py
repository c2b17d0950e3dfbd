"""Declared schemas of the marketplace tables.

Every reader uses these; nothing is inferred.  Money is decimal, times are
UTC wall-clock values without a zone (``timestamp_ntz``).
"""

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
ORDER_MONEY = DecimalType(20, 4)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()

USERS = _schema(
    ("u_id", L), ("u_name", S), ("first_name", S), ("last_name", S), ("u_email", S),
    ("phone_number", S), ("u_role", S), ("approval_status", S), ("created_at", TS),
)
SELLER_PROFILES = _schema(
    ("sp_id", L), ("u_id", L), ("shop_name", S), ("shop_description", S), ("address", S),
    ("seller_bio", S), ("workshop_address", S), ("created_at", TS),
)
CATEGORIES = _schema(("c_id", L), ("c_name", S), ("c_image", S))
COUPONS = _schema(
    ("cp_id", L), ("cp_code", S), ("cp_discount_perc", I), ("cp_status", S), ("created_at", TS),
)
PRODUCTS = _schema(
    ("p_id", L), ("seller_id", L), ("c_id", L), ("p_name", S), ("p_description", S),
    ("p_price", MONEY), ("p_old_price", MONEY), ("p_stock", I), ("p_occasion", S),
    ("p_status", S), ("p_material", S), ("p_filling", S), ("p_dimensions", S),
    ("p_weight", S), ("p_care", S), ("p_perfect_for", S), ("created_at", TS),
)
PRODUCT_IMAGES = _schema(("img_id", L), ("p_id", L), ("image_url", S))
REVIEWS = _schema(
    ("r_id", L), ("p_id", L), ("u_id", L), ("rating", I), ("comment", S), ("created_at", TS),
)
SHOP_ORDERS = _schema(
    ("order_id", L), ("u_id", L), ("seller_id", L), ("total_amount", ORDER_MONEY),
    ("discount_amount", ORDER_MONEY), ("coupon_used", S), ("order_status", S),
    ("shipping_address", S), ("payment_method", S), ("razorpay_order_id", S),
    ("razorpay_payment_id", S), ("created_at", TS),
)
ORDER_ITEMS = _schema(
    ("oi_id", L), ("order_id", L), ("p_id", L), ("product_name", S), ("quantity", I),
    ("price", MONEY), ("custom_note", S), ("is_custom", I), ("custom_request_id", L),
)
CUSTOM_REQUESTS = _schema(
    ("cr_id", L), ("u_id", L), ("seller_id", L), ("product_type", S), ("product_size", S),
    ("color_complexity", S), ("personalization_details", S), ("custom_message", S),
    ("request_details", S), ("urgency", S), ("quantity", I), ("estimated_price", MONEY),
    ("final_price", MONEY), ("delivery_time", S), ("reference_image", S), ("status", S),
    ("created_at", TS),
)
CART = _schema(("cart_id", L), ("u_id", L), ("p_id", L), ("quantity", I), ("custom_note", S))
COMMANDS = _schema(("seq", L), ("ts", TS), ("kind", S), ("u_id", L), ("payload", S))

# Tables that only the change jobs create; they start empty.
WISHLIST = _schema(("w_id", L), ("u_id", L), ("p_id", L), ("created_at", TS))
COMPLAINTS = _schema(
    ("comp_id", L), ("u_id", L), ("o_id", L), ("complaint_text", S),
    ("complaint_status", S), ("created_at", TS),
)

# The twelve stored tables, in load order, with their first-column key.
STORED = {
    "users": USERS,
    "seller_profiles": SELLER_PROFILES,
    "categories": CATEGORIES,
    "coupons": COUPONS,
    "products": PRODUCTS,
    "product_images": PRODUCT_IMAGES,
    "reviews": REVIEWS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "custom_requests": CUSTOM_REQUESTS,
    "cart": CART,
    "commands": COMMANDS,
}
DERIVED = {"wishlist": WISHLIST, "complaints": COMPLAINTS}
ALL_TABLES = {**STORED, **DERIVED}


def key_of(table: str) -> str:
    """The first column, which identifies a row of the table."""
    return ALL_TABLES[table].fields[0].name


# Payload fields of each command kind.  Scalars are kept as the JSON text of
# the value (numbers sent as text stay text); lists stay lists.
_TEXT_LIST = ArrayType(StringType())
COMMAND_FIELDS = {
    "cart_add": ["p_id", "quantity", "note"],
    "cart_set": ["p_id", "quantity"],
    "cart_remove": ["p_id"],
    "cart_clear": [],
    "wishlist_toggle": ["p_id"],
    "coupon_claim": ["code"],
    "checkout": ["paid", "shipping_address", "payment_method", "razorpay_order_id",
                 "razorpay_payment_id"],
    "review": ["p_id", "rating", "comment"],
    "complaint": ["order_id", "text"],
    "order_cancel": ["order_id"],
    "register": ["seller_form", "first_name", "last_name", "email", "phone_number", "role",
                 "shop_name", "address"],
    "name_update": ["first_name", "last_name", "u_name"],
    "shop_update": ["shop_name", "seller_bio", "workshop_address"],
    "seller_decision": ["target_u_id", "action"],
    "admin_grant": ["email"],
    "product_add": ["p_name", "p_description", "p_price", "p_stock", "c_id", "p_occasion",
                    "files"],
    "product_edit": ["p_id", "p_name", "p_price", "p_stock", "p_description", "c_id",
                     "p_occasion"],
    "images_replace": ["p_id", "files"],
    "product_decision": ["p_id", "action"],
    "product_delete": ["p_id"],
    "request_submit": ["seller_id", "product_type", "product_size", "color_complexity",
                       "addons", "urgency", "quantity", "estimated_price", "custom_message"],
    "request_decision": ["cr_id", "action", "final_price", "delivery_time"],
    "coupon_load": ["code", "discount"],
}
LIST_FIELDS = {"files", "addons"}


def payload_schema(kind: str) -> StructType:
    return StructType([
        StructField(f, _TEXT_LIST if f in LIST_FIELDS else StringType(), True)
        for f in COMMAND_FIELDS[kind]
    ])


__all__ = [
    "ALL_TABLES", "COMMAND_FIELDS", "DERIVED", "MONEY", "ORDER_MONEY", "STORED", "key_of",
    "payload_schema",
]
