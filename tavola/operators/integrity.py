"""Integrity checks over whole tables: constraints, unique keys, references, logs.

The declared rules live in `tavola.schema`; each check is generated from them.
Exact repeated rows count once everywhere. Deduplication is applied where it is
cheap: to the (few) findings rather than to the (many) input rows, and for
unique keys only to the key values that occur more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from tavola import schema as S
from tavola.sources.tables import Tables

TOTAL = "decimal(20,2)"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def constraint_rules(name: str) -> list[Column]:
    """One nullable rule-name column per declared check of table `name`."""
    rules: list[Column] = []
    nullable = set(S.NULLABLE.get(name, ()))
    for f in S.SCHEMAS[name].fields:
        if f.name not in nullable:
            rules.append(F.when(F.col(f.name).isNull(), F.lit(f"not_null:{f.name}")))
    for col, limit in S.LENGTH_LIMITS.get(name, {}).items():
        rules.append(F.when(F.length(col) > limit, F.lit(f"too_long:{col}")))
    for col in S.NOT_BLANK.get(name, ()):
        rules.append(F.when(F.expr(f"btrim({col}, ' ')") == "", F.lit(f"blank:{col}")))
    for col in S.POSITIVE_COLUMNS.get(name, ()):
        rules.append(F.when(F.col(col) <= 0, F.lit(f"not_positive:{col}")))
    for col, values in S.VALUE_LISTS.get(name, {}).items():
        rules.append(F.when(~F.col(col).isin(*values), F.lit(f"bad_value:{col}")))
    return rules


def table_breaches(df: DataFrame, name: str) -> DataFrame:
    """`table_name, id, rule` for every breach in one table (one scan, no shuffle)."""
    return (df.select(F.lit(name).alias("table_name"), F.col("id"),
                      F.explode(F.array_compact(F.array(*constraint_rules(name)))).alias("rule")))


def check_constraints(t: Tables) -> DataFrame:
    """Every breach of not-null, length, blank-name, positive and value-list checks."""
    return _union_all([table_breaches(t.get(n), n) for n in S.DOMAIN_TABLES]).distinct()


def _key_text(cols: tuple[str, ...]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def key_duplicates(df: DataFrame, name: str, cols: tuple[str, ...]) -> DataFrame:
    """Key values held by two or more distinct rows of `df`.

    A cheap count per key finds the candidates first; only rows of those keys
    are deduplicated, so exact copies (such as a repeated log row) are no breach.
    """
    present = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    candidates = present.groupBy(*cols).count().filter(F.col("count") > 1).drop("count")
    distinct_rows = present.join(candidates, list(cols), "left_semi").distinct()
    return (distinct_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
                    _key_text(cols).alias("key_value"), "copies"))


def check_unique(t: Tables) -> DataFrame:
    """Primary and unique key values held by more than one distinct row."""
    return _union_all([key_duplicates(t.get(n), n, cols) for n, cols in S.UNIQUE_KEYS])


def orphans(child: DataFrame, child_name: str, column: str, parent: DataFrame) -> DataFrame:
    """Child rows whose non-null `column` matches no parent id."""
    ids = parent.select(F.col("id").alias(column)).distinct()
    return (child.filter(F.col(column).isNotNull())
            .join(ids, column, "left_anti")
            .select(F.lit(child_name).alias("child_table"), F.lit(column).alias("fk_column"),
                    F.col("id").alias("child_id"), F.col(column).alias("missing_id"))
            .distinct())


def check_foreign_keys(t: Tables) -> DataFrame:
    """Orphans of the nine declared references."""
    return _union_all([orphans(t.get(c), c, col, t.get(p)) for c, col, p, _ in S.FOREIGN_KEYS])


def integrity_audit(t: Tables) -> DataFrame:
    """Finding counts per check kind, table and rule."""
    cons = (check_constraints(t).groupBy("table_name", "rule").count()
            .select(F.lit("constraint").alias("check_kind"), "table_name", "rule",
                    F.col("count").alias("breaches")))
    uniq = (check_unique(t).groupBy("table_name", "key_name").count()
            .select(F.lit("unique").alias("check_kind"), "table_name",
                    F.col("key_name").alias("rule"), F.col("count").alias("breaches")))
    refs = (check_foreign_keys(t).groupBy("child_table", "fk_column").count()
            .select(F.lit("reference").alias("check_kind"),
                    F.col("child_table").alias("table_name"), F.col("fk_column").alias("rule"),
                    F.col("count").alias("breaches")))
    return cons.unionByName(uniq).unionByName(refs)


# Allowed steps of an order's status log (the first row must be null -> pending).
LOG_STEPS = S.ORDER_TRANSITIONS + (("served", "cancelled"),)


def status_log_audit(t: Tables) -> DataFrame:
    """Orders whose status log breaks the allowed path or disagrees with the stored status.

    The window runs per order, so a partition holds one order's log (a handful
    of rows); the shuffle is on order id, which has no hot values.
    """
    log = t.order_status_history.distinct()
    w = Window.partitionBy("order_id").orderBy("changed_at", "id")
    allowed = reduce(lambda a, b: a | b,
                     [(F.col("old_status") == o) & (F.col("new_status") == n) for o, n in LOG_STEPS])
    first = F.row_number().over(w) == 1
    prev = F.lag("new_status").over(w)
    bad = (F.when(first, ~(F.col("old_status").isNull() & (F.col("new_status") == "pending")))
           .otherwise(~F.col("old_status").eqNullSafe(prev) | ~F.coalesce(allowed, F.lit(False))))
    marked = log.withColumn("bad", bad)
    per_order = (marked.groupBy("order_id")
                 .agg(F.min(F.when(F.col("bad"), F.struct("changed_at", "id"))).alias("fb"),
                      F.max(F.struct("changed_at", "id", "new_status")).alias("last"))
                 .select("order_id", F.col("fb.id").alias("first_bad_id"),
                         F.col("last.new_status").alias("last_status")))
    stored = t.dine_orders.select(F.col("id").alias("order_id"),
                                  F.col("status").alias("stored_status"))
    out = per_order.join(stored, "order_id", "full")
    return (out.withColumn("mismatch", ~F.col("last_status").eqNullSafe(F.col("stored_status")))
            .filter(F.col("first_bad_id").isNotNull() | F.col("mismatch"))
            .select("order_id", "first_bad_id", "last_status", "stored_status", "mismatch"))


def payment_reconciliation(t: Tables) -> DataFrame:
    """Orders whose payments disagree with their status or total."""
    totals = (t.order_items.groupBy("order_id")
              .agg(F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price_at_order"))
                   .cast(TOTAL).alias("order_total")))
    pays = (t.payments.groupBy("order_id")
            .agg(F.sum(F.when(F.col("payment_status") == "completed", F.col("amount")))
                 .cast(TOTAL).alias("completed_amount"),
                 F.count(F.lit(1)).alias("payment_rows"),
                 F.max(F.col("payment_status") == "completed").alias("any_completed")))
    orders = t.dine_orders.select(F.col("id").alias("order_id"),
                                  F.col("status").alias("order_status"),
                                  F.lit(True).alias("known"))
    scope = (orders.filter(F.col("order_status") == "paid").select("order_id")
             .unionByName(pays.select("order_id")).distinct())
    rows = (scope.join(orders, "order_id", "left").join(pays, "order_id", "left")
            .join(totals, "order_id", "left")
            .withColumn("order_total", F.coalesce("order_total", F.lit(0).cast(TOTAL)))
            .withColumn("payment_rows", F.coalesce("payment_rows", F.lit(0)).cast("bigint")))
    paid = F.col("order_status") == "paid"
    finding = (F.when(F.col("known").isNull(), "orphan_payment")
               .when(paid & (F.col("payment_rows") == 0), "no_payment")
               .when(F.col("payment_rows") >= 2, "multiple_payments")
               .when(paid & ~F.col("any_completed"), "not_completed")
               .when(F.col("completed_amount") != F.col("order_total"), "amount_mismatch")
               .when((F.col("payment_rows") > 0) & ~paid, "unpaid_order"))
    return (rows.withColumn("finding", finding).filter(F.col("finding").isNotNull())
            .select("order_id", "order_status", "order_total", "completed_amount",
                    "payment_rows", "finding"))


def _sql_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


def _constraint_sql() -> str:
    parts = []
    for n in S.DOMAIN_TABLES:
        nullable = set(S.NULLABLE.get(n, ()))
        conds = [(f"not_null:{f.name}", f"{f.name} IS NULL") for f in S.SCHEMAS[n].fields
                 if f.name not in nullable]
        conds += [(f"too_long:{c}", f"length({c}) > {lim}")
                  for c, lim in S.LENGTH_LIMITS.get(n, {}).items()]
        conds += [(f"blank:{c}", f"trim({c}, ' ') = ''") for c in S.NOT_BLANK.get(n, ())]
        conds += [(f"not_positive:{c}", f"{c} <= 0") for c in S.POSITIVE_COLUMNS.get(n, ())]
        conds += [(f"bad_value:{c}", f"{c} NOT IN ({_sql_list(v)})")
                  for c, v in S.VALUE_LISTS.get(n, {}).items()]
        parts += [f"SELECT DISTINCT '{n}' AS table_name, id, '{rule}' AS rule FROM {n} WHERE {cond}"
                  for rule, cond in conds]
    return "\nUNION\n".join(parts)


# Reference SQL: every breach of the declared checks, one query per rule.
CHECK_CONSTRAINTS_SQL = _constraint_sql()


def _unique_sql() -> str:
    parts = []
    for n, cols in S.UNIQUE_KEYS:
        present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        text = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        parts.append(f"SELECT '{n}' AS table_name, '{','.join(cols)}' AS key_name, {text} AS "
                     f"key_value, COUNT(*) AS copies FROM (SELECT DISTINCT * FROM {n}) d "
                     f"WHERE {present} GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1")
    return "\nUNION ALL\n".join(parts)


# Reference SQL: key values held by more than one distinct row.
CHECK_UNIQUE_SQL = _unique_sql()

# Reference SQL: child rows whose reference matches no parent id.
CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT DISTINCT '{c}' AS child_table, '{col}' AS fk_column, x.id AS child_id, "
    f"x.{col} AS missing_id FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} y WHERE y.id = x.{col})"
    for c, col, p, _ in S.FOREIGN_KEYS)

# Reference SQL: finding counts of the three checks together.
INTEGRITY_AUDIT_SQL = f"""
SELECT 'constraint' AS check_kind, table_name, rule, COUNT(*) AS breaches
FROM ({CHECK_CONSTRAINTS_SQL}) c GROUP BY table_name, rule
UNION ALL
SELECT 'unique', table_name, key_name, COUNT(*) FROM ({CHECK_UNIQUE_SQL}) u
GROUP BY table_name, key_name
UNION ALL
SELECT 'reference', child_table, fk_column, COUNT(*) FROM ({CHECK_FOREIGN_KEYS_SQL}) r
GROUP BY child_table, fk_column
"""

_LOG_ALLOWED = " OR ".join(f"(old_status = '{o}' AND new_status = '{n}')" for o, n in LOG_STEPS)

# Reference SQL: orders whose status log breaks the path or disagrees with the order.
STATUS_LOG_AUDIT_SQL = f"""
WITH log AS (SELECT DISTINCT * FROM order_status_history),
w AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, id) AS rn,
    lag(new_status) OVER (PARTITION BY order_id ORDER BY changed_at, id) AS prev
  FROM log),
m AS (
  SELECT *, CASE WHEN rn = 1 THEN NOT (old_status IS NULL AND new_status = 'pending')
                 ELSE old_status IS DISTINCT FROM prev OR NOT COALESCE({_LOG_ALLOWED}, false)
            END AS bad
  FROM w),
per AS (
  SELECT order_id,
    arg_min(id, (changed_at, id)) FILTER (WHERE bad) AS first_bad_id,
    arg_max(new_status, (changed_at, id)) AS last_status
  FROM m GROUP BY order_id)
SELECT COALESCE(p.order_id, o.id) AS order_id, p.first_bad_id, p.last_status,
  o.status AS stored_status, p.last_status IS DISTINCT FROM o.status AS mismatch
FROM per p FULL OUTER JOIN dine_orders o ON o.id = p.order_id
WHERE p.first_bad_id IS NOT NULL OR p.last_status IS DISTINCT FROM o.status
"""

# Reference SQL: orders whose payments disagree with their status or total.
PAYMENT_RECONCILIATION_SQL = """
WITH totals AS (SELECT order_id, SUM(quantity * unit_price_at_order) AS t
                FROM order_items GROUP BY order_id),
pays AS (SELECT order_id, SUM(amount) FILTER (WHERE payment_status = 'completed') AS done,
           COUNT(*) AS n, bool_or(payment_status = 'completed') AS any_done
         FROM payments GROUP BY order_id),
scope AS (SELECT id AS order_id FROM dine_orders WHERE status = 'paid'
          UNION SELECT order_id FROM pays),
rows AS (
  SELECT s.order_id, o.status AS order_status, o.id IS NOT NULL AS known,
    CAST(COALESCE(t.t, 0) AS DECIMAL(20,2)) AS order_total,
    CAST(p.done AS DECIMAL(20,2)) AS completed_amount, COALESCE(p.n, 0) AS payment_rows,
    p.any_done
  FROM scope s LEFT JOIN dine_orders o ON o.id = s.order_id
  LEFT JOIN pays p ON p.order_id = s.order_id LEFT JOIN totals t ON t.order_id = s.order_id),
f AS (
  SELECT *, CASE
    WHEN NOT known THEN 'orphan_payment'
    WHEN order_status = 'paid' AND payment_rows = 0 THEN 'no_payment'
    WHEN payment_rows >= 2 THEN 'multiple_payments'
    WHEN order_status = 'paid' AND NOT any_done THEN 'not_completed'
    WHEN completed_amount <> order_total THEN 'amount_mismatch'
    WHEN payment_rows > 0 AND order_status <> 'paid' THEN 'unpaid_order' END AS finding
  FROM rows)
SELECT order_id, order_status, order_total, completed_amount, payment_rows, finding
FROM f WHERE finding IS NOT NULL
"""
