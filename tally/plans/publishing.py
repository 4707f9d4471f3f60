"""Publishing the order and user tables as Avro messages for the stream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.messages import encode_orders, publish_users_versioned
from tally.session import work_path
from tally.sinks.tables import TableStore
from tally.sinks.topics import publish_messages
from tally.sinks.warehouse import Warehouse
from tally.tables import read_table

ORDER_TOPIC, USER_TOPIC = "order_topic", "users-topic"


def order_and_user_messages(orders: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages (``topic``, ``key``, ``value``) of all orders and users, and the orders that can't be encoded.

    Orders have no key, so that they spread over all partitions of their topic; users are keyed by id.
    """
    encoded, rejects = encode_orders(orders)
    order_messages = encoded.select(F.lit(ORDER_TOPIC).alias("topic"), F.lit(None).cast("string").alias("key"), "value")
    user_messages = publish_users_versioned(users).select(F.lit(USER_TOPIC).alias("topic"), "key", "value")
    return order_messages.union(user_messages), rejects


def publish_orders_and_users_job(spark: SparkSession, folder: str, kafka_servers: str | None = None) -> DataFrame:
    """Publish all orders and users, and return what the topics hold.

    Orders that can't be encoded go to the table ``unpublished_orders`` of the ``rejects``
    database, with the reason.  With Kafka, the messages sent are returned.
    """
    orders, users = (read_table(spark, folder, name) for name in ("paper_orders", "app_users"))
    records, rejects = order_and_user_messages(orders, users)
    Warehouse.default(spark, "rejects").write(rejects, "unpublished_orders")
    table = "published_" + work_path(spark, fresh=True)[-12:]
    store = TableStore(spark, table, warehouse=Warehouse.default(spark, "topics"))
    publish_messages(records, store, kafka_servers)
    return records if kafka_servers else store.read()
