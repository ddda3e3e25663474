"""Menu listings, search, grouping and counts.

Categories are a fixed, tiny dimension (a few dozen names at most), so they are
broadcast; the menu itself is joined by size-based planning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tavola.functions.text import strip_ws
from tavola.sources.tables import Tables

LISTING_COLUMNS = ("id", "name", "price", "available", "category_name", "category_id")


def _categories(t: Tables) -> DataFrame:
    return F.broadcast(t.categories.select(F.col("id").alias("category_id"),
                                           F.col("name").alias("category_name")))


def menu_rows(t: Tables) -> DataFrame:
    """Menu items of a known category with the category's name (unsorted)."""
    return t.menu_items.join(_categories(t), "category_id").select(*LISTING_COLUMNS)


def menu_listing(t: Tables) -> DataFrame:
    """Every item of a known category, by category name, item name and id."""
    return menu_rows(t).orderBy("category_name", "name", "id")


MENU_LISTING_SQL = """
SELECT m.id, m.name, m.price, m.available, c.name AS category_name, m.category_id
FROM menu_items m JOIN categories c ON c.id = m.category_id
ORDER BY category_name, m.name, m.id
"""


def category_listing(t: Tables) -> DataFrame:
    """All categories by name, then id."""
    return t.categories.select("id", "name", "created_at").orderBy("name", "id")


CATEGORY_LISTING_SQL = "SELECT id, name, created_at FROM categories ORDER BY name, id"


def menu_search(t: Tables, q: str) -> DataFrame:
    """Listing rows whose item or category name holds `q` (trimmed), ignoring case.

    The text is matched literally (`contains`, not LIKE), so `%` and `_` only
    match themselves; a blank query keeps every row.
    """
    needle = F.lower(strip_ws(F.lit(q)))
    hit = (F.lower("name").contains(needle) | F.lower("category_name").contains(needle))
    return menu_rows(t).filter(hit).orderBy("category_name", "name", "id")


MENU_SEARCH_SQL = """
SELECT m.id, m.name, m.price, m.available, c.name AS category_name, m.category_id
FROM menu_items m JOIN categories c ON c.id = m.category_id
WHERE contains(lower(m.name), 'crème') OR contains(lower(c.name), 'crème')
ORDER BY category_name, m.name, m.id
"""


def menu_by_category(t: Tables, rows: DataFrame | None = None) -> DataFrame:
    """One row per category with items, holding them sorted by name, then id.

    `rows` are listing rows to group (the whole listing by default; a search
    result or the orderable menu also fit). Each category's list is built by
    partial `collect_list` per task and merged; the output row of a category
    holds all its items, which is what the grouped menu is.
    """
    rows = menu_rows(t) if rows is None else rows
    return (rows.groupBy("category_id", "category_name")
            .agg(F.array_sort(F.collect_list(F.struct("name", "id", "price", "available")))
                 .alias("sorted"))
            .select("category_id", "category_name",
                    F.transform("sorted", lambda x: F.struct(
                        x["id"].alias("id"), x["name"].alias("name"),
                        x["price"].alias("price"), x["available"].alias("available")))
                    .alias("items"))
            .orderBy("category_name", "category_id"))


def orderable_menu(t: Tables) -> DataFrame:
    """Listing rows that are available to order."""
    return menu_rows(t).filter("available").orderBy("category_name", "name", "id")


ORDERABLE_MENU_SQL = """
SELECT m.id, m.name, m.price, m.available, c.name AS category_name, m.category_id
FROM menu_items m JOIN categories c ON c.id = m.category_id
WHERE m.available ORDER BY category_name, m.name, m.id
"""


def menu_availability_stats(t: Tables) -> DataFrame:
    """Total, available and unavailable items of the listing."""
    return menu_rows(t).agg(
        F.count(F.lit(1)).alias("total_items"),
        F.count_if("available").cast("bigint").alias("available_items"),
        F.count_if(~F.col("available")).cast("bigint").alias("unavailable_items"))


MENU_AVAILABILITY_STATS_SQL = """
SELECT COUNT(*) AS total_items,
  COUNT(*) FILTER (WHERE m.available) AS available_items,
  COUNT(*) FILTER (WHERE NOT m.available) AS unavailable_items
FROM menu_items m JOIN categories c ON c.id = m.category_id
"""


def category_item_counts(t: Tables) -> DataFrame:
    """Items per category, available or not, zero included."""
    counts = t.menu_items.groupBy("category_id").agg(F.count(F.lit(1)).alias("item_count"))
    return (t.categories.select(F.col("id").alias("category_id"),
                                F.col("name").alias("category_name"))
            .join(counts, "category_id", "left")
            .select("category_id", "category_name",
                    F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"))
            .orderBy("category_name", "category_id"))


CATEGORY_ITEM_COUNTS_SQL = """
SELECT c.id AS category_id, c.name AS category_name, COUNT(m.id) AS item_count
FROM categories c LEFT JOIN menu_items m ON m.category_id = c.id
GROUP BY c.id, c.name ORDER BY c.name, c.id
"""


def load_catalog(t: Tables, seed: DataFrame) -> DataFrame:
    """Resolve seed menu rows naming their category by text; drop unknown names.

    `seed` has item_id, name, price, available and category_name; the name must
    equal a stored category name exactly.
    """
    cats = F.broadcast(t.categories.select(F.col("name").alias("category_name"),
                                           F.col("id").alias("category_id")))
    return (seed.join(cats, "category_name")
            .select("item_id", "name", "price", "available", "category_id"))
