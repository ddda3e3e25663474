"""How long tables and kitchen are busy, and when tables can still be booked."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, functions as F

from tavola.operators.seating import ts_lit
from tavola.sources.tables import Tables

SLOT_MINUTES = 90
_SECOND = 1_000_000
_HOUR = 3600 * _SECOND
_MINUTE = 60 * _SECOND


def _local_date(ts: str, tz: str) -> F.Column:
    return F.to_date(F.from_utc_timestamp(ts, tz))


def table_occupancy(t: Tables, tz: str = "UTC") -> DataFrame:
    """`table_id, date, occupied_seconds, order_count` per dining table and day in `tz`.

    An order occupies its table from its first to its last status change. Time that several
    orders share counts once; a stay over midnight counts on both days.

    Stays are cut at midnight and then by the hour, and the time covered is added up hour by
    hour. So even a table that every venue shares has only an hour's orders in one place.
    """
    stays = (t.order_status_history.groupBy("order_id")
             .agg(F.min("changed_at").alias("since"), F.max("changed_at").alias("until"))
             .filter("since < until")
             .join(t.dine_orders.select(F.col("id").alias("order_id"), "table_id"), "order_id")
             .join(t.restaurant_tables.select(F.col("id").alias("table_id")), "table_id", "left_semi"))
    midnight = lambda date: F.unix_micros(F.to_utc_timestamp(date.cast("timestamp"), tz))
    days = (stays.withColumn("date", F.explode(F.sequence(_local_date("since", tz), _local_date("until", tz))))
            .withColumn("day", midnight(F.col("date")))
            .withColumn("a", F.greatest(F.unix_micros("since"), "day"))
            .withColumn("b", F.least(F.unix_micros("until"), midnight(F.date_add("date", 1))))
            .filter("a < b").select("table_id", "date", "a", "b", "day"))
    hours = (days.withColumn("hour", F.explode(F.expr(
                f"sequence((a - day) div {_HOUR}, (b - day - 1) div {_HOUR})")))
             .withColumn("a", F.greatest("a", F.expr(f"day + hour * {_HOUR}")))
             .withColumn("b", F.least("b", F.expr(f"day + (hour + 1) * {_HOUR}"))))
    before = (Window.partitionBy("table_id", "date", "hour").orderBy("a", "b")
              .rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("b") - F.greatest("a", F.coalesce(F.max("b").over(before), "a"))
    covered = (hours.withColumn("new", F.greatest(new, F.lit(0))).groupBy("table_id", "date")
               .agg(F.expr(f"sum(new) div {_SECOND}").alias("occupied_seconds")))
    counts = days.groupBy("table_id", "date").agg(F.count(F.lit(1)).alias("order_count"))
    return covered.join(counts, ["table_id", "date"]).select(
        "table_id", "date", "occupied_seconds", "order_count")


TABLE_OCCUPANCY_SQL = """
WITH stays AS (
  SELECT o.table_id, o.id, min(h.changed_at) AS since, max(h.changed_at) AS until
  FROM order_status_history h JOIN dine_orders o ON o.id = h.order_id
  WHERE o.table_id IN (SELECT id FROM restaurant_tables)
  GROUP BY ALL HAVING min(h.changed_at) < max(h.changed_at)),
days AS (
  SELECT table_id, id, CAST(d AS DATE) AS date, greatest(epoch_us(since), epoch_us(d)) AS a,
    least(epoch_us(until), epoch_us(d + INTERVAL 1 DAY)) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('day', since AT TIME ZONE 'UTC'),
                                         until AT TIME ZONE 'UTC', INTERVAL 1 DAY)) AS d FROM stays)),
reach AS (
  SELECT *, coalesce(max(b) OVER (PARTITION BY table_id, date ORDER BY a, b
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a) AS covered FROM days WHERE a < b)
SELECT table_id, date, CAST(sum(greatest(b - greatest(a, covered), 0)) // 1000000 AS BIGINT)
  AS occupied_seconds, count(*) AS order_count
FROM reach GROUP BY table_id, date
"""

BOOKABLE_FROM, BOOKABLE_TO = "2026-01-01 00:00:00", "2026-01-31 00:00:00"


def free_booking_windows(t: Tables, since: str | datetime = BOOKABLE_FROM,
                         until: str | datetime = BOOKABLE_TO,
                         slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """`table_id, table_number, window_start, window_end`: when a table can be booked.

    A booked reservation blocks its table for `slot_minutes` before and after it. Tables in
    maintenance are left out; a table without bookings is free for the whole period.

    Two bookings less than two slots apart leave no room between them. Of the bookings in a
    stretch of that length only the first and the last matter, so each table comes down to a
    number of rows that depends on the period, not on its bookings.
    """
    slot = slot_minutes * _MINUTE
    start, end = F.unix_micros(ts_lit(since)), F.unix_micros(ts_lit(until))
    at = F.unix_micros("reservation_time")
    booked = (t.reservations.filter(F.col("status") == "booked").select("table_id", at.alias("at"))
              .filter(F.col("at").between(start - slot, end + slot))
              .groupBy("table_id", F.expr(f"floor(at / {2 * slot}D)").alias("stretch"))
              .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    tables = t.restaurant_tables.filter(F.col("status") != "maintenance").select(
        F.col("id").alias("table_id"), "table_number")
    close = (end + slot).alias("first")  # as if a booking followed the period
    limits = booked.select("table_id", "first", "last").unionByName(
        tables.select("table_id", close, (end + slot).alias("last")))
    order = Window.partitionBy("table_id").orderBy("first", "last")
    gaps = limits.select(
        "table_id", F.greatest(start, F.coalesce(F.lag("last").over(order) + slot, start)).alias("a"),
        F.least(end, F.col("first") - slot).alias("b")).filter("a < b")
    return gaps.join(tables, "table_id").select(
        "table_id", "table_number", F.timestamp_micros("a").alias("window_start"),
        F.timestamp_micros("b").alias("window_end"))


FREE_BOOKING_WINDOWS_SQL = f"""
WITH period AS (SELECT TIMESTAMPTZ '{BOOKABLE_FROM}+00' AS since, TIMESTAMPTZ '{BOOKABLE_TO}+00' AS until),
ends AS (
  SELECT t.id, t.table_number, since AS free_from, NULL AS blocked_from FROM restaurant_tables t, period
  UNION ALL SELECT t.id, t.table_number, r.reservation_time + INTERVAL {SLOT_MINUTES} MINUTE,
    r.reservation_time - INTERVAL {SLOT_MINUTES} MINUTE
  FROM reservations r JOIN restaurant_tables t ON t.id = r.table_id WHERE r.status = 'booked'),
next AS (
  SELECT e.id, e.table_number, greatest(e.free_from, since) AS a, coalesce(least(until, (
      SELECT min(n.blocked_from) FROM ends n WHERE n.id = e.id
        AND n.free_from > greatest(e.free_from, since))), until) AS b
  FROM ends e, period)
SELECT DISTINCT id AS table_id, table_number, a AS window_start, b AS window_end FROM next
WHERE a < b AND id NOT IN (SELECT id FROM restaurant_tables WHERE status = 'maintenance')
"""


def service_times(t: Tables, tz: str = "UTC") -> DataFrame:
    """How long orders stayed in each status, by the day in `tz` on which they entered it.

    Returns `date, status, stays, avg_minutes, median_minutes, longest_minutes`. An order's
    last status has no end yet and is left out.

    The median is exact. Stays are counted by the minute first, which tells in which minute
    the middle ones lie; only the stays of that minute are then put in order.
    """
    log = t.order_status_history.distinct()
    path = Window.partitionBy("order_id").orderBy("changed_at", "id")
    group = ["date", "status"]
    stays = (log.withColumn("left", F.lead("changed_at").over(path)).filter("left is not null")
             .select(_local_date("changed_at", tz).alias("date"), F.col("new_status").alias("status"),
                     (F.unix_micros("left") - F.unix_micros("changed_at")).alias("length"))
             .groupBy(*group, "length").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("minute", F.expr(f"length div {_MINUTE}")))
    by_minute = stays.groupBy(*group, "minute").agg(
        F.sum("n").alias("n"), F.sum(F.col("length").cast("decimal(28,0)") * F.col("n")).alias("total"),
        F.max("length").alias("longest"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    by_minute = by_minute.select(
        *group, "minute", "n", F.sum("n").over(whole).alias("stays"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("total").over(whole).alias("total"), F.max("longest").over(whole).alias("longest"))
    low, high = F.expr("(stays + 1) div 2"), F.expr("stays div 2 + 1")
    middle = by_minute.filter((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).drop("n")
    upto = Window.partitionBy(*group, "minute").orderBy("length").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (stays.join(middle, [*group, "minute"])
              .withColumn("last", F.col("before") + F.sum("n").over(upto)))
    holds = lambda rank: F.max(F.when((F.col("last") - F.col("n") < rank) & (rank <= F.col("last")),
                                      F.col("length")))
    return ranked.groupBy(*group, "stays", "total", "longest").agg(
        holds(low).alias("low"), holds(high).alias("high")).select(
            *group, "stays", (F.col("total").cast("double") / F.col("stays") / _MINUTE).alias("avg_minutes"),
            ((F.col("low") + F.col("high")) / 2 / _MINUTE).alias("median_minutes"),
            (F.col("longest") / _MINUTE).alias("longest_minutes"))


SERVICE_TIMES_SQL = """
WITH stays AS (
  SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS date, new_status AS status,
    (epoch_us(lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, id))
      - epoch_us(changed_at)) / 60e6 AS minutes
  FROM (SELECT DISTINCT * FROM order_status_history))
SELECT date, status, count(*) AS stays, avg(minutes) AS avg_minutes,
  quantile_cont(minutes, 0.5) AS median_minutes, max(minutes) AS longest_minutes
FROM stays WHERE minutes IS NOT NULL GROUP BY date, status
"""


def peak_hours(t: Tables) -> DataFrame:
    """How many orders were open at once, hour by hour: `hour, peak_orders, peak_at,
    orders_open, avg_orders`.

    An order is open from its first to its last status change. `peak_at` is the earliest
    moment of the hour with the largest number.

    Orders are cut by the hour. Openings and closings are added up by the minute first and
    then within each minute, so that no task has to put a whole hour in order.
    """
    hour_after = F.col("hour") + F.expr("interval 1 hour")
    parts = (t.order_status_history.groupBy("order_id")
             .agg(F.min("changed_at").alias("since"), F.max("changed_at").alias("until"))
             .filter("since < until")
             .withColumn("hour", F.explode(F.expr(
                 "sequence(date_trunc('hour', since), "
                 "date_trunc('hour', until - interval 1 microsecond), interval 1 hour)")))
             .select("hour", F.greatest("since", "hour").alias("a"), F.least("until", hour_after).alias("b")))
    length = F.unix_micros("b") - F.unix_micros("a")
    hours = parts.groupBy("hour").agg(F.count(F.lit(1)).alias("orders_open"),
                                      (F.sum(length) / _HOUR).alias("avg_orders"))
    changes = (parts.select("hour", F.inline(F.array(
                   F.struct(F.col("a").alias("at"), F.lit(1).alias("change")),
                   F.struct(F.col("b").alias("at"), F.lit(-1).alias("change")))))
               .filter(F.col("at") < hour_after)
               .groupBy("hour", "at").agg(F.sum("change").alias("change"))
               .withColumn("minute", F.date_trunc("minute", "at")))
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = changes.groupBy("hour", "minute").agg(F.sum("change").alias("change")).select(
        "hour", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    upto = Window.partitionBy("hour", "minute").orderBy("at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    peaks = (changes.withColumn("within", F.sum("change").over(upto)).join(minutes, ["hour", "minute"])
             .groupBy("hour").agg(F.max(F.struct((F.col("before") + F.col("within")).alias("orders"),
                                                 (-F.unix_micros("at")).alias("at"))).alias("peak")))
    return hours.join(peaks, "hour").select(
        "hour", F.col("peak.orders").alias("peak_orders"),
        F.timestamp_micros(-F.col("peak.at")).alias("peak_at"), "orders_open", "avg_orders")


PEAK_HOURS_SQL = """
WITH spans AS (
  SELECT min(changed_at) AS since, max(changed_at) AS until FROM order_status_history
  GROUP BY order_id HAVING min(changed_at) < max(changed_at)),
parts AS (
  SELECT hour, greatest(since, hour) AS a, least(until, hour + INTERVAL 1 HOUR) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS hour
        FROM spans) WHERE hour < until),
levels AS (
  SELECT x.hour, x.a AS moment, count(*) AS orders
  FROM (SELECT DISTINCT hour, a FROM parts) x
  JOIN parts p ON p.hour = x.hour AND p.a <= x.a AND x.a < p.b GROUP BY ALL),
peaks AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY orders DESC, moment) AS place FROM levels)
SELECT hour, orders AS peak_orders, moment AS peak_at, orders_open, avg_orders
FROM peaks JOIN (SELECT hour, count(*) AS orders_open, sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS avg_orders
                 FROM parts GROUP BY hour) USING (hour)
WHERE place = 1
"""
