"""Daily summary snapshots for a range of as-of days, in one pass over the extracts.

The snapshot for day ``d`` is the summary over current sales built from
rows extracted before ``d + 1`` day.  Instead of recomputing the whole
history once per day, the backfill works with validity intervals:

1. every sale version is current from its extract day until the extract
   day of the next version of the same sale (a version replaced the same
   day is never current);
2. each version adds itself to its (customer, product) totals and its
   (customer, day) purchase counts on the day it becomes current and takes
   itself away on the day it is replaced; cumulative sums over those signed
   changes give each total and each purchase day as a series of intervals;
3. the changes are summed per customer, product or purchase day, and day, and then
   gathered by customer; its favourites and longest streak are worked out for
   each day on which its own sales change (its *change days*);
4. rows that stay the same from one change day to the next are kept as one, and
   are repeated for the as-of days they hold only where snapshots are asked for.

Work grows with the customers' change days times their purchase days, never with
the number of days times the whole history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakwise.functions import pad_customer_number, sale_day
from streakwise.sources.extract import KEY, VERSION

CUSTOMER = "customer_id"
# Stands for "no later change day" where a key column cannot be NULL.
_OPEN_END = dt.date(9999, 12, 31)


def version_intervals(extract: DataFrame) -> DataFrame:
    """Sale versions with the as-of days they are current for: ``[valid_from, valid_to)``."""
    # Shuffled once by sale, which serves both the resends and the order of its versions.
    versions = extract.repartition(KEY).dropDuplicates([KEY, VERSION])
    w = Window.partitionBy(KEY).orderBy(VERSION)
    day = sale_day(VERSION)
    with_next = versions.withColumn("valid_from", day).withColumn("valid_to", F.lead(day).over(w))
    return with_next.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def signed_events(intervals: DataFrame) -> DataFrame:
    """+1 when a version becomes current, -1 when it is replaced, as canonical rows."""
    came = F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("sign"))
    went = F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("sign"))
    return intervals.select(
        F.col("cust_id").alias(CUSTOMER),
        F.col("product_sold").alias("product"),
        sale_day("trans_date").alias("day"),
        F.col("units_sold").alias("units"),
        F.inline(F.array(came, went)),
    ).where(F.col("at").isNotNull())


def _amounts() -> list[Column]:
    """What an event adds to a total; its ``sales`` also count for the purchase day."""
    sign = F.col("sign").cast("long")
    return [
        (sign * F.coalesce(F.col("units").cast("long"), F.lit(0))).alias("units_sum"),
        F.when(F.col("units").isNotNull(), sign).otherwise(0).alias("units_known"),
        sign.alias("sales"),
    ]


def state_changes(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each event adds to its (customer, product) total and to its (customer, day) count."""
    return events.select(CUSTOMER, "product", "at", *_amounts()), events.select(CUSTOMER, "day", "at", _amounts()[-1])


def summed(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The sums of all other columns per key."""
    return changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in changes.columns if c not in keys])


def _with_covered_days(series: DataFrame, ks: DataFrame) -> DataFrame:
    """Each interval with ``covered``: the entries of its customer's ``ks`` on the change days it covers."""
    k = ks.select(F.col(CUSTOMER).alias("_c"), "ks")
    joined = series.join(k, series[CUSTOMER].eqNullSafe(k["_c"])).drop("_c")
    start = F.array_position("ks.k", F.col("valid_from"))
    stop = F.when(F.col("valid_to").isNull(), F.size("ks") + 1).otherwise(F.array_position("ks.k", F.col("valid_to")))
    covered = F.slice("ks", start.cast("int"), (stop - start).cast("int"))
    return joined.withColumn("covered", covered).drop("ks", "valid_from", "valid_to")


def favourites_on_change_days(totals: DataFrame, ks: DataFrame) -> DataFrame:
    """Each customer's favourite products on each of its change days: ``k``, ``next_k``, ``favourite_product``.

    A customer's totals of all products on all its change days are many times the
    result, so they are neither shuffled nor sorted: the greatest total of each change
    day is found first, and then only the intervals that reach it are spread over days.
    """
    units = F.when(F.col("units_known") > 0, F.col("units_sum"))
    totals = totals.select(CUSTOMER, "product", "valid_from", "valid_to", units.alias("total_units"))
    days = ks.select(CUSTOMER, F.transform("ks", lambda k: F.struct(k.alias("k"))).alias("ks"))
    held = _with_covered_days(totals, days).select(CUSTOMER, F.explode("covered.k").alias("k"), "total_units")
    every = ks.select(CUSTOMER, F.explode("ks").alias("k"), F.lit(None).cast("long").alias("total_units"))
    best = held.union(every).groupBy(CUSTOMER, "k").agg(F.max("total_units").alias("best"))
    tops = best.groupBy(CUSTOMER).agg(F.sort_array(F.collect_list(F.struct("k", "best"))).alias("tops"))

    def with_next(top: Column, i: Column) -> Column:
        after = F.try_element_at("tops", (i + 2).cast("int"))["k"]
        return F.struct(top["k"].alias("k"), F.coalesce(after, F.lit(_OPEN_END)).alias("next_k"), top["best"].alias("best"))

    reached = F.filter("covered", lambda top: top["best"].eqNullSafe(F.col("total_units")))
    rows = _with_covered_days(totals, tops.select(CUSTOMER, F.transform("tops", with_next).alias("ks")))
    return rows.select(CUSTOMER, F.col("product").alias("favourite_product"), F.explode(reached).alias("_t")).select(
        "_t.k", "_t.next_k", CUSTOMER, "favourite_product"
    )


def change_day_summaries(extract: DataFrame, last_day: dt.date | None = None) -> DataFrame:
    """Summary rows of every customer with the as-of days they held, by changes up to ``last_day``.

    The columns are those of ``summaries_after_changes``.
    """
    events = signed_events(version_intervals(extract))
    if last_day is not None:
        events = events.where(F.col("at") <= F.lit(last_day))
    # One pass over the versions gives both kinds of changes.
    both = events.withColumn("of_day", F.explode(F.array(F.lit(False), F.lit(True))))
    totals = {"product": F.when(~F.col("of_day"), F.col("product")), "day": F.when(F.col("of_day"), F.col("day"))}
    return summaries_after_changes(both.withColumns(totals).select(CUSTOMER, "at", "of_day", "product", "day", *_amounts()))


def changes_of_both(totals: DataFrame, days: DataFrame) -> DataFrame:
    """Changes of totals and of purchase days in one frame, told apart by ``of_day``."""
    return totals.withColumn("of_day", F.lit(False)).unionByName(days.withColumn("of_day", F.lit(True)), True)


def summaries_after_changes(changes: DataFrame) -> DataFrame:
    """Summary rows with the time they held, from the changes of totals and purchase days.

    Columns: the raw ``customer_id``, ``favourite_product``, ``longest_streak``, ``k`` and
    ``next_k``.  A customer's rows hold together from ``k`` until the day before ``next_k``,
    when any of them changes; ``next_k`` is 9999-12-31 for the current ones.

    Changes are summed per product or purchase day first, so a customer's changes fit
    arrays: a few per product and calendar day, however many sales it has.
    """
    steps = summed(changes, [CUSTOMER, "of_day", "product", "day", "at"])
    at = F.unix_date("at").alias("at")
    known = [F.coalesce(c, F.lit(0)).alias(c) for c in ("units_sum", "units_known", "sales")]
    # A NULL day is a day of its own, next to no other.
    day = F.coalesce(F.unix_date("day"), F.lit(-(10**8))).alias("day")
    arrays = steps.groupBy(CUSTOMER).agg(
        F.collect_list(F.when(~F.col("of_day"), F.struct("product", at, *known))).alias("t"),
        F.collect_list(F.when(F.col("of_day"), F.struct(day, at, "sales"))).alias("d"),
    )
    fields = ["t.product", "t.at", "t.units_sum", "t.units_known", "t.sales", "d.day", "d.at", "d.sales"]
    named = arrays.select(CUSTOMER, *[F.col(f).alias(f.replace(".", "_")) for f in fields])
    rows = f"{CUSTOMER} bigint, favourite_product string, longest_streak bigint, k date, next_k date"
    return named.mapInArrow(_summaries_over_time(), rows)


def _summaries_over_time() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns customers with arrays of changes into their summary rows over time."""
    still = (_OPEN_END - dt.date(1970, 1, 1)).days
    unknown = np.iinfo(np.int64).min  # less than any total

    def when(owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Customer and day as one number that sorts by both."""
        return owner * 2**33 + at + 2**31

    def running(owner: np.ndarray, key: np.ndarray, at: np.ndarray, *amounts: np.ndarray) -> list[np.ndarray]:
        """Sums so far per customer and key, with the time from which and until which they hold."""
        order = np.lexsort((at, key, owner))
        owner, key, at = owner[order], key[order], at[order]
        first = np.append(True, (owner[1:] != owner[:-1]) | (key[1:] != key[:-1]))
        start = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
        until = np.where(np.append(first[1:], True), still, np.append(at[1:], still))
        sums = [np.cumsum(a[order]) - (np.cumsum(a[order]) - a[order])[start] for a in amounts]
        return [owner, key, when(owner, at), when(owner, until), *sums]

    def longest_runs(day: np.ndarray, start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
        """The longest run of consecutive days at each of ``n`` times; a day is there from ``start`` to ``end``."""
        longest = np.zeros(n, np.int64)
        if not len(day):
            return longest
        new = np.flatnonzero(np.append(True, day[1:] != day[:-1]))
        place = np.arange(len(new))
        alone = np.append(True, np.diff(day[new]) != 1)
        rows = max(1, 4_000_000 // len(day))
        for low in range(0, n, rows):
            time = np.arange(low, min(n, low + rows))[:, None]
            there = np.logical_or.reduceat((start <= time) & (time < end), new, axis=1)
            begun = np.maximum.accumulate(np.where(there, np.where(alone, place, 0), place + 1), axis=1)
            longest[low : low + rows] = (place + 1 - begun).max(axis=1)
        return longest

    def summarise(batch: pa.RecordBatch) -> pa.RecordBatch:
        customers = batch.column(0)

        def flat(name: str) -> np.ndarray:
            return batch.column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64)

        def owners(name: str) -> np.ndarray:
            return np.repeat(np.arange(len(batch)), batch.column(name).value_lengths().to_numpy(zero_copy_only=False))

        products = batch.column("t_product").flatten().dictionary_encode(null_encoding="encode")
        code = products.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        owner, at = owners("t_at"), flat("t_at")
        times = np.unique(when(owner, at))
        whose = times // 2**33
        bounds = np.searchsorted(whose, np.arange(len(batch) + 1))

        amounts = [flat(f"t_{n}") for n in ("units_sum", "units_known", "sales")]
        _, code, start, end, units, known, sales = running(owner, code, at, *amounts)
        total = np.where(known > 0, units, unknown)
        held = np.flatnonzero(sales > 0)
        held = held[np.argsort(total[held], kind="stable")]
        start, end = np.searchsorted(times, start[held]), np.searchsorted(times, end[held])
        spans = list(zip(start.tolist(), end.tolist(), total[held].tolist(), strict=True))
        best = np.full(len(times), unknown)
        for a, b, n in spans:  # from the least total to the greatest
            best[a:b] = n
        hits = [np.flatnonzero(best[a:b] == n) + a for a, b, n in spans]
        place = np.concatenate([np.empty(0, np.int64), *hits])
        winner = np.repeat(code[held], [len(h) for h in hits])

        streak = np.zeros(len(times), np.int64)
        owner, day, start, end, sales = running(owners("d_at"), flat("d_day"), flat("d_at"), flat("d_sales"))
        there = sales > 0
        owner, day = owner[there], day[there]
        start, end = np.searchsorted(times, start[there]), np.searchsorted(times, end[there])
        of = np.searchsorted(owner, np.arange(len(batch) + 1))
        for i, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            mine = slice(of[i], of[i + 1])
            streak[low:high] = longest_runs(day[mine], start[mine] - low, end[mine] - low, high - low)

        # Times at which a customer's rows differ from those before.
        width = len(products.dictionary) + 1
        row = place * width + winner
        kept = np.bincount(place, np.isin(row - width, row), minlength=len(times))
        count = np.bincount(place, minlength=len(times))
        same = (kept == count) & (count == np.append(0, count[:-1])) & (streak == np.append(0, streak[:-1]))
        opens = ~same
        opens[bounds[:-1][bounds[:-1] < len(times)]] = True
        new = np.flatnonzero(opens)
        day_of = times % 2**33 - 2**31
        after = np.append(new[1:], len(times))
        inside = np.append(whose, -1)[after] == whose[new]
        until = np.zeros(len(times), np.int64)
        until[new] = np.where(inside, np.append(day_of, still)[after], still)

        pick = opens[place]
        place, winner = place[pick], winner[pick]
        # Favourites and streaks are joined by plain equality, so those of the NULL customer stay apart.
        nobody = customers.is_null().to_numpy(zero_copy_only=False)
        apart = new[nobody[whose[new]] & (count[new] > 0)]
        every = np.append(place, apart)
        product = pa.array(np.append(winner, apart * 0), mask=np.arange(len(every)) >= len(place))
        no_streak = nobody[whose[every]] & (np.arange(len(every)) < len(place))
        columns = [
            customers.take(pa.array(whose[every])),
            products.dictionary.take(product).cast(pa.string()),
            pa.array(streak[every], mask=no_streak),
            pa.array(day_of[every].astype(np.int32)).cast(pa.date32()),
            pa.array(until[every].astype(np.int32)).cast(pa.date32()),
        ]
        return pa.RecordBatch.from_arrays(columns, [CUSTOMER, "favourite_product", "longest_streak", "k", "next_k"])

    def over_time(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield summarise(batch)

    return over_time


def _longest_run(spans: Column, k: Column) -> Column:
    """The longest run of consecutive days among the purchase days present on day ``k``.

    ``spans`` has each day with the time it is present, sorted by day.  A NULL
    day comes first and is a run of its own.  0 when no day is present.
    """

    def take(seen: Column, span: Column) -> Column:
        present = (span["valid_from"] <= k) & (span["valid_to"] > k)
        run = F.when(span["day"] == seen["day"] + 1, seen["run"] + 1).otherwise(F.lit(1))
        longest = F.greatest(seen["longest"], run)
        return F.when(present, F.struct(span["day"].alias("day"), run.alias("run"), longest.alias("longest"))).otherwise(seen)

    none = F.struct(F.lit(None).cast("int").alias("day"), F.lit(0).alias("run"), F.lit(0).alias("longest"))
    return F.aggregate(spans, none, take, lambda seen: seen["longest"])


def streaks_on_change_days(days: DataFrame, ks: DataFrame) -> DataFrame:
    """Each customer's longest streak on each of its change days: ``k``, ``next_k``, ``longest_streak``.

    A customer's purchase days with their times fit one array: a few per calendar
    day, however many sales it has.
    """
    span = F.struct(
        F.unix_date("day").alias("day"), "valid_from", F.coalesce("valid_to", F.lit(_OPEN_END)).alias("valid_to")
    )
    spans = days.groupBy(F.col(CUSTOMER).alias("_c")).agg(F.sort_array(F.collect_list(span)).alias("spans"))
    # The arrays are small for the work they cause, so Spark must not merge their partitions by size.
    tasks = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = ks.join(spans, ks[CUSTOMER].eqNullSafe(spans["_c"])).repartition(tasks, CUSTOMER)
    streaks = F.transform("ks", lambda k: F.struct(k.alias("k"), _longest_run(F.col("spans"), k).alias("n")))
    each = both.select(CUSTOMER, "ks", F.posexplode(streaks).alias("_i", "_s")).where(F.col("_s.n") > 0)
    after = F.coalesce(F.try_element_at("ks", F.col("_i") + 2), F.lit(_OPEN_END))
    return each.select("_s.k", after.alias("next_k"), CUSTOMER, F.col("_s.n").cast("bigint").alias("longest_streak"))


def snapshots(
    extract: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    print_id=pad_customer_number,
) -> DataFrame:
    """Summary rows with ``as_of`` for every day in ``[first_day, last_day]``."""
    summary = change_day_summaries(extract, last_day)
    lo = F.greatest(F.col("k"), F.lit(first_day))
    hi = F.least(F.date_sub(F.col("next_k"), 1), F.lit(last_day))
    return summary.where(lo <= hi).select(
        F.explode(F.sequence(lo, hi)).alias("as_of"),
        print_id(F.col(CUSTOMER)).alias(CUSTOMER),
        "favourite_product",
        "longest_streak",
    )


def summary_history(extract: DataFrame, print_id=pad_customer_number) -> DataFrame:
    """Each customer's summary rows with the days they held: ``valid_from`` to ``valid_to``.

    ``valid_to`` is exclusive and NULL while the rows are current.  Changes that
    move neither a favourite nor the streak don't split an interval; a customer that
    drops out (all its sales moved to other customers) starts a new one when it returns.
    """
    return change_day_summaries(extract).select(
        print_id(F.col(CUSTOMER)).alias(CUSTOMER),
        "favourite_product",
        "longest_streak",
        F.col("k").alias("valid_from"),
        F.when(F.col("next_k") != F.lit(_OPEN_END), F.col("next_k")).alias("valid_to"),
    )


def extract_day_bounds(extract: DataFrame) -> tuple[dt.date, dt.date]:
    """Days of the earliest and latest ``extracted_at`` (one small aggregate)."""
    row = extract.agg(F.min(sale_day(VERSION)), F.max(sale_day(VERSION))).first()
    return row[0], row[1]


def written_days(spark: SparkSession, path: str) -> set:
    """As-of days already present in the snapshot folder (partition values)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(conf).exists(p):
        return set()
    return {r[0] for r in spark.read.parquet(path).select("as_of").distinct().collect()}


def backfill(
    spark: SparkSession,
    extract: DataFrame,
    path: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Write one snapshot per as-of day under ``path`` (partitioned by ``as_of``).

    A restart resumes at the first day in the range without a snapshot;
    days from there on are (re)written with dynamic partition overwrite, so
    a half-written day is replaced, never doubled.
    """
    lo, hi = extract_day_bounds(extract)
    first_day = first_day or lo
    last_day = last_day or hi
    done = written_days(spark, path)
    day = first_day
    while day <= last_day and day in done:
        day += dt.timedelta(days=1)
    if day <= last_day:
        (
            snapshots(extract, day, last_day)
            .hint("rebalance", F.col("as_of"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("as_of")
            .parquet(path)
        )
    out = spark.read.parquet(path)
    return out.where(F.col("as_of").between(F.lit(first_day), F.lit(last_day))).select(
        "as_of", CUSTOMER, "favourite_product", "longest_streak"
    )
