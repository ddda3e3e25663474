"""What the menu items earned, and how much of them guests will order."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, functions as F

from tavola.sources.tables import Tables

MONEY_TOTAL = "decimal(20,2)"


def menu_performance(t: Tables) -> DataFrame:
    """Quantity and revenue of every menu item in every month, and how it compares.

    An order counts in the month of its first completed payment. Returns `month,
    menu_item_id, category_id, quantity, revenue, category_share, category_rank,
    revenue_change`; the change is against the calendar month before, and items that are
    no longer on the menu form a category of their own.

    Ranks are counted from the number of items per revenue: first in steps of 100, then
    within a step. So a category may hold any number of items.
    """
    sold = (t.payments.filter("payment_status = 'completed'").groupBy("order_id")
            .agg(F.to_date(F.trunc(F.min("paid_at"), "month")).alias("month")))
    items = (t.order_items.join(sold, "order_id").groupBy("month", "menu_item_id")
             .agg(F.sum("quantity").alias("quantity"),
                  F.sum(F.col("quantity") * F.col("unit_price_at_order"))
                  .cast(MONEY_TOTAL).alias("revenue"))
             .join(t.menu_items.select(F.col("id").alias("menu_item_id"), "category_id"),
                   "menu_item_id", "left"))
    past = Window.partitionBy("menu_item_id").orderBy("month")
    before = F.when(F.lag("month").over(past) == F.add_months("month", -1), F.lag("revenue").over(past))
    items = items.withColumn("revenue_change", (
        F.col("revenue") - F.coalesce(before, F.lit(0))).cast(MONEY_TOTAL))

    group = ["month", "category_id"]
    above = lambda w, order: F.coalesce(F.sum("n").over(
        w.orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    amounts = (items.groupBy(*group, "revenue").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("step", F.floor(F.col("revenue") / 100)))
    category = Window.partitionBy(*group)
    steps = (amounts.groupBy(*group, "step")
             .agg(F.sum("n").alias("n"), F.sum(F.col("revenue") * F.col("n")).alias("total"))
             .select(*group, "step", above(category, "step").alias("higher"),
                     F.sum("total").over(category).alias("total")))
    ranks = (amounts.withColumn("within", above(Window.partitionBy(*group, "step"), "revenue")).alias("a")
             .join(steps.alias("s"), F.expr(
                 "a.month = s.month and a.step = s.step and a.category_id <=> s.category_id"))
             .select("a.month", "a.category_id", "a.revenue", "total",
                     (F.col("higher") + F.col("within") + 1).alias("category_rank")))
    return (items.alias("i").join(ranks.alias("r"), F.expr(
                "i.month = r.month and i.revenue = r.revenue and i.category_id <=> r.category_id"))
            .select("i.month", "menu_item_id", "i.category_id", "quantity", "i.revenue",
                    F.when(F.col("total") != 0, F.col("i.revenue").cast("double")
                           / F.col("total").cast("double")).alias("category_share"),
                    "category_rank", "revenue_change"))


MENU_PERFORMANCE_SQL = """
WITH sold AS (
  SELECT order_id, CAST(date_trunc('month', min(paid_at) AT TIME ZONE 'UTC') AS DATE) AS month
  FROM payments WHERE payment_status = 'completed' GROUP BY order_id),
earned AS (
  SELECT s.month, i.menu_item_id, m.category_id, CAST(sum(i.quantity) AS BIGINT) AS quantity,
    CAST(sum(i.quantity * i.unit_price_at_order) AS DECIMAL(20,2)) AS revenue
  FROM order_items i JOIN sold s USING (order_id) LEFT JOIN menu_items m ON m.id = i.menu_item_id
  GROUP BY ALL)
SELECT e.month, e.menu_item_id, e.category_id, e.quantity, e.revenue,
  e.revenue::DOUBLE / nullif(sum(e.revenue) OVER c, 0)::DOUBLE AS category_share,
  rank() OVER (c ORDER BY e.revenue DESC) AS category_rank,
  CAST(e.revenue - coalesce(p.revenue, 0) AS DECIMAL(20,2)) AS revenue_change
FROM earned e LEFT JOIN earned p
  ON p.menu_item_id = e.menu_item_id AND p.month = e.month - INTERVAL 1 MONTH
WINDOW c AS (PARTITION BY e.month, e.category_id)
"""

FORECAST_START = date(2025, 12, 1)
FORECAST_DAYS = 28
#: Days after which a day's demand counts half as much for the forecast.
HALF_LIFE = 28
WEEKDAY_DAYS = 56


def demand_forecast(t: Tables, start: date = FORECAST_START, days: int = FORECAST_DAYS,
                    tz: str = "UTC") -> DataFrame:
    """`menu_item_id, date, forecast, actual`: the expected and the real demand for each item
    on each of `days` days from `start`, for items ordered before.

    An item's forecast is its mean demand per day, in which recent days count more, times
    how busy that weekday is for the whole service. Only lines before `start` are used.
    """
    lines = t.order_items.select("menu_item_id", "quantity", F.to_date(
        F.from_utc_timestamp("created_at", tz)).alias("date"))
    known = lines.filter(F.col("date") < F.lit(start))
    age = F.date_diff(F.lit(start), "date")
    keep = 0.5 ** (1 / HALF_LIFE)
    span = F.greatest(F.max(age), F.lit(HALF_LIFE))  # a new item has few days to go by
    level = known.groupBy("menu_item_id").agg(
        (F.sum(F.col("quantity") * F.pow(F.lit(keep), age - 1)) * (1 - keep)
         / (1 - F.pow(F.lit(keep), span))).alias("level"))

    weekday = (known.filter(F.col("date") >= F.lit(start - timedelta(days=WEEKDAY_DAYS)))
               .groupBy(F.weekday("date").alias("weekday")).agg(F.sum("quantity").alias("n")))
    share = weekday.crossJoin(weekday.agg(F.sum("n").alias("total"))).select(
        "weekday", (7 * F.col("n") / F.col("total")).alias("busy"))
    ahead = (t.spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
             .withColumn("weekday", F.weekday("date")).join(share, "weekday", "left")
             .agg(F.collect_list(F.struct("date", F.coalesce("busy", F.lit(1.0)).alias("busy"))).alias("ahead")))
    actual = (lines.filter(F.col("date").between(F.lit(start), F.lit(start + timedelta(days=days - 1))))
              .groupBy("menu_item_id", "date").agg(F.sum("quantity").alias("actual")))
    return (level.crossJoin(ahead).select("menu_item_id", "level", F.inline("ahead"))
            .join(actual, ["menu_item_id", "date"], "left")
            .select("menu_item_id", "date",
                    F.greatest(F.col("level") * F.col("busy"), F.lit(0.0)).alias("forecast"),
                    F.coalesce("actual", F.lit(0)).alias("actual")))
