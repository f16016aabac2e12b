"""The customer summary kept up to date batch by batch from kept state.

State, as layers of small additions (``streakwise.sources.layers``):

* ``sales``   — sale versions as they came, to know what a correction replaces;
* ``totals``  — signed changes per (customer, product): summed units, number of
  non-NULL units and number of sales;
* ``days``    — signed changes of the number of sales per (customer, day);
* ``summary`` — rows that came into the summary (+1) or left it (-1), by raw customer key.

A batch of extract rows becomes signed changes: each sale adds its newest version
and takes away the one stored before; resends cancel out.  Only the customers
whose totals or days change are summarised again, from all their days, so a late
day that joins two runs is counted right.  A batch writes what it changes and no
more: the rest of a table stays in the layers below.

Restarts: all four additions are published in one step with the batch's label.  A
stopped batch leaves nothing behind, and a repeated one changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.functions import pad_customer_number, sale_day
from streakwise.operators import favourite_products, longest_streaks
from streakwise.operators.summary import combine_summary
from streakwise.plans.backfill import CUSTOMER, summed
from streakwise.plans.history import BUCKET, ROW, signed_sums
from streakwise.session import shared_folder
from streakwise.sources.extract import KEY, VERSION, current_sales
from streakwise.sources.layers import LayeredTables

TOTAL_KEYS, DAY_KEYS = [CUSTOMER, "product"], [CUSTOMER, "day"]
#: Columns of the kept aggregates, for reading them before the first batch.
SCHEMAS = {
    "totals": "customer_id bigint, product string, units_sum bigint, units_known bigint, sales bigint",
    "days": "customer_id bigint, day date, sales bigint",
    "summary": "customer_id bigint, favourite_product string, longest_streak bigint, moved bigint",
}


def signed_changes(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Each changed sale's newest version with ``sign`` +1, and the newest one ``stored`` before the batch with -1.

    Both are picked in one grouping by sale; sales that only came again are left out.
    """
    used = ["cust_id", "product_sold", "trans_date", "units_sold", VERSION]
    rows = batch.select(KEY, *used, F.lit(False).alias("_kept"))
    if stored is not None:
        rows = rows.union(stored.select(KEY, *used, F.lit(True)))
    row = F.struct(*used)
    sales = rows.groupBy(KEY).agg(
        F.max_by(row, VERSION).alias("_new"), F.max_by(row, F.when(F.col("_kept"), F.col(VERSION))).alias("_old")
    )
    changed = sales.where(F.col(f"_old.{VERSION}").isNull() | (F.col(f"_new.{VERSION}") > F.col(f"_old.{VERSION}")))
    signs = F.array(*[F.struct(F.col(c).alias("_row"), F.lit(n).alias("sign")) for c, n in (("_new", 1), ("_old", -1))])
    versions = changed.select(F.inline(signs)).where(F.col("_row").isNotNull())
    sign = F.col("sign")
    return versions.select("_row.*", "sign").select(
        F.col("cust_id").alias(CUSTOMER),
        F.col("product_sold").alias("product"),
        sale_day("trans_date").alias("day"),
        (F.coalesce(F.col("units_sold").cast("long"), F.lit(0)) * sign).alias("units_sum"),
        F.when(F.col("units_sold").isNotNull(), sign).otherwise(0).alias("units_known"),
        sign.alias("sales"),
    )


def totals_view(totals: DataFrame) -> DataFrame:
    """Kept totals in the shape of ``product_totals``."""
    total = F.when(F.col("units_known") > 0, F.col("units_sum"))
    return totals.select(*TOTAL_KEYS, total.alias("total_units"), "sales")


def _touching(rows: DataFrame, customers: DataFrame) -> DataFrame:
    keys = customers.select(F.col(CUSTOMER).alias("_c"))
    return rows.join(keys, rows[CUSTOMER].eqNullSafe(keys["_c"]), "left_semi")


class SummaryState:
    """Kept state and summary under ``path``; apply extract batches in order.

    ``bucket_width`` is the number of sale ids that one folder of sale versions covers; a
    batch reads only the folders of its own sales.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        print_id: Callable[[Column], Column] = pad_customer_number,
        bucket_width: int = 1_000_000,
        fan_in: int = 8,
    ):
        self.spark, self.print_id, self.bucket_width = spark, print_id, bucket_width
        merges = {
            "sales": lambda layers: layers,  # the latest version is picked when they are read
            "totals": signed_sums(TOTAL_KEYS),
            "days": signed_sums(DAY_KEYS),
            "summary": signed_sums(ROW),
        }
        self.state = LayeredTables(spark, path, merges, {"sales": BUCKET}, fan_in)

    def _stored(self, name: str) -> DataFrame:
        rows = self.state.read(name)
        return self.spark.createDataFrame([], SCHEMAS[name]) if rows is None else rows

    def sales(self) -> DataFrame:
        """The current version of every sale; there must have been a batch."""
        rows = self.state.read("sales")
        if rows is None:
            raise FileNotFoundError(f"no batch was applied at {self.state.path}")
        return current_sales(rows).drop(BUCKET)

    def totals(self) -> DataFrame:
        """Units and sales per customer and product."""
        return totals_view(summed(self._stored("totals"), TOTAL_KEYS).where("sales != 0"))

    def days(self) -> DataFrame:
        """Sales per customer and day."""
        return summed(self._stored("days"), DAY_KEYS).where("sales != 0")

    def summary(self) -> DataFrame:
        """The current summary: customer_id, favourite_product, longest_streak."""
        rows = summed(self._stored("summary"), ROW).where("moved > 0")
        return rows.select(self.print_id(F.col(CUSTOMER)).alias(CUSTOMER), *ROW[1:])

    def _versions_before(self, batch: DataFrame) -> DataFrame | None:
        """All stored versions of the batch's sales."""
        stored = self.state.read("sales")
        if stored is None:
            return None
        touched = [r[0] for r in batch.select(BUCKET).distinct().collect()]
        return stored.where(F.col(BUCKET).isin(touched)).join(batch.select(KEY), KEY, "left_semi")

    def _with_earlier(self, name: str, changes: DataFrame, customers: DataFrame) -> DataFrame:
        """Changes and what is stored of their customers, dealt by customer for all that follows."""
        stored = self.state.read(name)
        rows = changes if stored is None else changes.unionByName(_touching(stored, customers))
        return rows.repartition(CUSTOMER)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Fold one batch of extract rows into the state; ``label``s must rise."""
        done = self.state.label()
        if done is not None and label <= done:
            return
        shared_folder(self.spark)
        batch = batch.withColumn(BUCKET, F.floor(F.col(KEY) / self.bucket_width).cast("long"))
        changes = signed_changes(batch, self._versions_before(batch)).checkpoint()
        totals = self.state.write("totals", self.state.merges["totals"](changes.drop("day")))
        days = self.state.write("days", self.state.merges["days"](changes.select(*DAY_KEYS, "sales")))
        customers = totals.rows.select(CUSTOMER).union(days.rows.select(CUSTOMER)).distinct().checkpoint()

        all_totals = summed(self._with_earlier("totals", totals.rows, customers), TOTAL_KEYS).where("sales != 0")
        all_days = summed(self._with_earlier("days", days.rows, customers), DAY_KEYS).where("sales != 0")
        rows = combine_summary(favourite_products(totals_view(all_totals)), longest_streaks(all_days))
        moves = rows.select(*ROW, F.lit(1).cast("long").alias("moved"))
        before = self.state.read("summary")
        if before is not None:
            moves = moves.unionByName(_touching(before, customers).withColumn("moved", -F.col("moved")))
        added = {"sales": batch, "totals": totals, "days": days, "summary": self.state.merges["summary"](moves)}
        self.state.add(added, label)
