"""Declared schemas of every input table.

Inputs are read with these schemas rather than inferred ones, so a file whose
column types drift fails at the scan instead of deep inside a job.  Times are
zone-less (UTC wall time).
"""

from pyspark.sql import types as T

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Social app: one feed view or like, user attributes repeated on each row.
    "feed_actions": _schema(
        ("user_id", _L), ("post_id", _L), ("action", _S), ("time", _TS), ("gender", _I),
        ("age", _I), ("country", _S), ("city", _S), ("os", _S), ("source", _S), ("exp_group", _I)),
    # Social app: one message sent; attributes are the sender's.
    "message_actions": _schema(
        ("user_id", _L), ("receiver_id", _L), ("time", _TS), ("source", _S), ("exp_group", _I),
        ("gender", _I), ("age", _I), ("country", _S), ("city", _S), ("os", _S)),
    # Online school: experiment assignments, activity, payments, answers, purchases.
    "student_groups": _schema(("student_id", _L), ("experiment", _S), ("grp", _S), ("batch", _S)),
    "active_students": _schema(("student_id", _L)),
    "student_checks": _schema(("student_id", _L), ("rev", _D)),
    "answers": _schema(("st_id", _L), ("time", _TS), ("correct", _B), ("subject", _S)),
    "course_purchases": _schema(("st_id", _L), ("sale_time", _TS), ("money", _D), ("subject", _S)),
    # Marketplace: customer records, orders and order lines.
    "shop_customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _I),
        ("customer_city", _S), ("customer_state", _S)),
    "shop_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S), ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS), ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS), ("order_estimated_delivery_date", _TS)),
    "order_lines": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _D), ("freight_value", _D)),
    # Ranked lists.
    "game_sales": _schema(
        ("rank", _L), ("name", _S), ("platform", _S), ("year", _I), ("genre", _S), ("publisher", _S),
        ("na_sales", _D), ("eu_sales", _D), ("jp_sales", _D), ("other_sales", _D), ("global_sales", _D)),
    "domains": _schema(("rank", _L), ("domain", _S)),
}
