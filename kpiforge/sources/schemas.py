"""Explicit schemas of the input tables.

Reading with a declared schema keeps column types stable across files and lets Spark skip schema
inference; every job reads its inputs through these.
"""

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()

FEED_ACTIONS = T.StructType([
    T.StructField("user_id", _L), T.StructField("post_id", _L), T.StructField("action", _S),
    T.StructField("time", _TS), T.StructField("os", _S), T.StructField("source", _S),
    T.StructField("country", _S), T.StructField("city", _S), T.StructField("age", _L),
    T.StructField("gender", _L), T.StructField("exp_group", _L),
])

MESSAGE_ACTIONS = T.StructType([
    T.StructField("user_id", _L), T.StructField("receiver_id", _L), T.StructField("time", _TS),
    T.StructField("source", _S), T.StructField("exp_group", _L), T.StructField("gender", _L),
    T.StructField("age", _L), T.StructField("country", _S), T.StructField("city", _S),
    T.StructField("os", _S),
])

INVOICES = T.StructType([
    T.StructField("InvoiceNo", _S), T.StructField("CustomerCode", _S),
    T.StructField("InvoiceDate", _TS), T.StructField("Amount", T.DecimalType(18, 2)),
])

TRIAL_USERS = T.StructType([
    T.StructField("uid", _L), T.StructField("age", _L), T.StructField("gender", _L),
    T.StructField("country", _S), T.StructField("visit_days", _S), T.StructField("coins", _D),
    T.StructField("was_premium", _D), T.StructField("is_premium", _D),
    T.StructField("total_revenue", _L), T.StructField("arm", _S),
])

TRIAL_PAYMENTS = T.StructType([
    T.StructField("uid", _L), T.StructField("country", _S), T.StructField("joined_at", _TS),
    T.StructField("paid_at", _TS), T.StructField("revenue", _L), T.StructField("payment_id", _L),
    T.StructField("from_page", _S), T.StructField("product_type", _S), T.StructField("arm", _S),
])

REPORT_OUTBOX = T.StructType([
    T.StructField("chat_id", _L), T.StructField("report_date", T.DateType()), T.StructField("version", _L),
    T.StructField("written_at", _TS), T.StructField("section", _S), T.StructField("metric", _S),
    T.StructField("value", _D), T.StructField("dod", _D), T.StructField("wow", _D), T.StructField("text", _S),
])

SCHEMAS = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "invoices": INVOICES,
    "trial_users": TRIAL_USERS,
    "trial_payments": TRIAL_PAYMENTS,
    "report_outbox": REPORT_OUTBOX,
}
