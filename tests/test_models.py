"""Learned reports: held-out ranking quality and recommendation rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streakwise.models.next_day import habit_features
from streakwise.queries import models, sales
from tests.conftest import duckdb_rows, rows_of


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_next_day_model_ranks_buyers_first(spark, sf001):
    cutoff = "2025-10-01"
    scored = dict(rows_of(models.next_day_purchase_model(spark, sf001, cutoff)))
    seen = {
        r[0]
        for r in duckdb_rows(
            "WITH cur AS (SELECT * FROM tx_extract QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1) "
            f"SELECT DISTINCT cust_id FROM cur WHERE cust_id IS NOT NULL AND CAST(trans_date AS DATE) < DATE '{cutoff}'",
            sf001,
        )[1]
    }
    buyers = {
        r[0]
        for r in duckdb_rows(
            "WITH cur AS (SELECT * FROM tx_extract QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY extracted_at DESC) = 1) "
            f"SELECT DISTINCT cust_id FROM cur WHERE CAST(trans_date AS DATE) = DATE '{cutoff}'",
            sf001,
        )[1]
    }
    assert set(scored) == seen
    assert all(0.0 <= p <= 1.0 for p in scored.values())
    ids = sorted(scored)
    assert _auc([scored[i] for i in ids], [i in buyers for i in ids]) >= 0.65


def test_recommendations_are_unbought(spark, sf001):
    recs = models.product_recommendations(spark, sf001)
    bought = sales.customer_product_totals(spark, sf001).select("cust_id", "product_sold")
    assert recs.join(bought, ["cust_id", "product_sold"]).count() == 0
    per_customer = recs.groupBy("cust_id").agg(F.max("rank").alias("m"), F.count("*").alias("n"))
    assert per_customer.where("m > 5 OR n > 5").count() == 0
    assert recs.count() > 0


def test_every_customer_gets_k_when_catalog_allows(spark, sf001):
    recs = models.product_recommendations(spark, sf001, k=5)
    totals = sales.customer_product_totals(spark, sf001)
    catalog = totals.select("product_sold").where("product_sold IS NOT NULL").distinct().count()
    bought = totals.where("cust_id IS NOT NULL AND product_sold IS NOT NULL").groupBy("cust_id").count()
    got = dict(rows_of(recs.groupBy("cust_id").count()))
    rated = {r[0] for r in rows_of(totals.where("total_units > 0 AND product_sold IS NOT NULL AND cust_id IS NOT NULL").select("cust_id").distinct())}
    for cust, n in rows_of(bought):
        if cust in rated:
            assert got.get(cust, 0) == min(5, catalog - n), cust


def test_habit_features_of_an_anchor_day(spark):
    """Made-up purchase days: a run of three up to the eve, and a first purchase on the anchor day itself."""
    day = dt.date(2025, 3, 10)
    rows = [(1, day - dt.timedelta(days=n)) for n in (0, 1, 2, 3, 7, 40)] + [(2, day), (3, day - dt.timedelta(days=2))]
    days, anchors = spark.createDataFrame(rows, "customer_id long, day date"), spark.createDataFrame([(day,)], "t date")
    features = habit_features(days, anchors)
    assert features._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    names = ["customer_id", "recency", "streak", "active_7", "active_28", "active_91", "same_weekday_13w", "first_seen", "label"]
    assert rows_of(features.select(names)) == [(1, 1, 3, 4, 4, 5, 1, 40, 1.0), (3, 2, 0, 1, 1, 1, 0, 2, 0.0)]
