"""What is asked of a database (none is started here), and copies between stores."""

import datetime as dt
from tally.plans.messages import ORDER_COLUMNS, decode_orders, read_versioned_users
from tally.sinks.warehouse import Warehouse


def test_a_database_of_another_application_is_left_alone(spark, scratch):
    earlier = Warehouse(spark, "kept_shop", f"{scratch}/kept_shop")
    earlier.write(spark.range(3), "orders")
    for rows in (5, 7):
        Warehouse.default(spark, "kept_shop").write(spark.range(rows), "orders")
    assert earlier.table("orders").count() == 3 and Warehouse.default(spark, "kept_shop").table("orders").count() == 7
