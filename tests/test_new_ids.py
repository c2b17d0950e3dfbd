"""Ids of new rows never overlap, however many rows one command creates."""

import json
from datetime import datetime
from decimal import Decimal

from handloom.operators.changes import add_products
from handloom.sources.schemas import COMMANDS, USERS
from handloom.sources.tables import bundle_from

T0 = datetime(2025, 3, 1, 10, 0)


def _user(u_id, role):
    return (u_id, "A B", "A", "B", None, None, role, "Approved", T0)


def test_uploads_of_many_files(spark):
    body = {"p_name": "Mug", "p_price": "5", "p_stock": "1", "files": [f"{i}.jpg" for i in range(1001)]}
    commands = [(seq, T0, "product_add", 7, json.dumps(body)) for seq in (1, 2)]
    t = bundle_from(spark, {"users": spark.createDataFrame([_user(7, "seller")], USERS),
                            "commands": spark.createDataFrame(commands, COMMANDS)})
    images = add_products(t).tables.product_images
    assert images.count() == images.select("img_id").distinct().count() == 2002
