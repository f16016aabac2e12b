"""The checks before a summary is published, with made-up sales and served rows."""

from __future__ import annotations

import datetime as dt

from streakwise.plans.publish import publish_if_sound
from streakwise.session import fresh_folder
from streakwise.sources.stores import FolderTables
from tests.conftest import rows_of

SERVED = "customer_id string, favourite_product string, longest_streak bigint"


def test_published_only_if_all_checks_pass(spark):
    day = dt.date(2024, 1, 1)
    sales = spark.createDataFrame(
        [(i, day, "AAAA111", 1) for i in range(1, 20)], "customer_id long, transaction_date date, product string, units int"
    )
    store = FolderTables(spark, fresh_folder(spark, "gate"))
    served = [(f"{i:07d}", "OLDX000", 1) for i in range(1, 20)]
    # One of 20 customers is lost: exactly 5%, which passes.
    store.write(spark.createDataFrame([*served, served[0], ("0000099", None, 1)], SERVED), "customers", "overwrite")
    checks = {r.check_name: tuple(r)[1:] for r in publish_if_sound(sales, store).collect()}
    assert checks == {
        "lost_customers": (20, 1, True, True), "shared_ids": (19, 0, True, True), "incomplete_rows": (19, 0, True, True),
    }
    published = rows_of(store.read("customers"))
    assert published == [(f"{i:07d}", "AAAA111", 1) for i in range(1, 20)]
    again = publish_if_sound(sales, store).where("check_name = 'lost_customers'").first()
    assert (again.affected, again.published) == (0, True) and rows_of(store.read("customers")) == published
    # Two lost of 19 are too many: the table stays.
    fewer = publish_if_sound(sales.where("customer_id > 2"), store).collect()
    assert not any(r.published for r in fewer) and rows_of(store.read("customers")) == published
