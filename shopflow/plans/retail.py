"""Retail jobs, one per table, check or report.

Every job reads the raw feeds under ``source_dir`` (``customers``,
``products``, ``shop_orders``, ``order_items``) with their declared schemas.
Table jobs store their result in the catalog namespace ``namespace`` and
return the stored table read back; the others return a lazy DataFrame.

``as_of`` is the run time stamped into audit columns and used for account
ages. It defaults to :data:`shopflow.session.REPORTING_CUTOFF`; ``None``
means the current time.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import as_of_literal
from shopflow.operators import activity, audit, baskets, current_state, features, forecast, gold, integrity, quality, reports, silver
from shopflow.operators.layout import TABLE_LAYOUTS, bounds_from
from shopflow.plans.layers import (
    COMMENTS,
    ENTITIES,
    NAMESPACE,
    TABLES,
    build_gold,
    copy_layer_tables,
    count_tables,
    environment_namespace,
    list_published,
    read_layer,
    silver_frames,
    store_layer_table,
    store_silver_table,
)
from shopflow.session import REPORTING_CUTOFF, use_utc
from shopflow.sources.feeds import LANDING_LAYOUT, read_feeds
from shopflow.sources.sinks import store_table, table_details, table_properties

# ---------------------------------------------------------------- helpers


def _raw(spark, source_dir, fmt="parquet", layout=LANDING_LAYOUT, entities=ENTITIES):
    use_utc(spark)
    return read_feeds(spark, source_dir, entities, fmt, layout)


def _silver(spark, source_dir, as_of, entities=ENTITIES, fmt="parquet", layout=LANDING_LAYOUT):
    raw = _raw(spark, source_dir, fmt, layout, entities)
    return silver_frames(raw, as_of_literal(as_of))


# ---------------------------------------------------------------- bronze


def _store_bronze(spark, source_dir, entity, namespace, fmt, layout, files=None):
    raw = _raw(spark, source_dir, fmt, layout, (entity,))[entity]
    return store_layer_table(raw, f"bronze_{entity}", namespace, files=files)


def bronze_customers(spark: SparkSession, source_dir: str, namespace: str = NAMESPACE,
                     fmt: str = "parquet", layout: str = LANDING_LAYOUT) -> DataFrame:
    """Store the customer feed unchanged as ``bronze_customers``."""
    return _store_bronze(spark, source_dir, "customers", namespace, fmt, layout)


def bronze_products(spark: SparkSession, source_dir: str, namespace: str = NAMESPACE,
                    fmt: str = "parquet", layout: str = LANDING_LAYOUT) -> DataFrame:
    """Store the product feed unchanged as ``bronze_products``."""
    return _store_bronze(spark, source_dir, "products", namespace, fmt, layout)


def bronze_orders(spark: SparkSession, source_dir: str, namespace: str = NAMESPACE,
                  fmt: str = "parquet", layout: str = LANDING_LAYOUT) -> DataFrame:
    """Store the order feed unchanged (copies and versions kept) as ``bronze_orders``."""
    return _store_bronze(spark, source_dir, "orders", namespace, fmt, layout)


def bronze_order_items(spark: SparkSession, source_dir: str, namespace: str = NAMESPACE,
                       fmt: str = "parquet", layout: str = LANDING_LAYOUT) -> DataFrame:
    """Store the order-line feed unchanged (copies kept) as ``bronze_order_items``."""
    return _store_bronze(spark, source_dir, "order_items", namespace, fmt, layout)


# ---------------------------------------------------------------- silver


def _store_silver(spark, source_dir, entity, as_of, namespace, fmt="parquet", layout=LANDING_LAYOUT):
    raw = _raw(spark, source_dir, fmt, layout, (entity,))[entity]
    return store_silver_table(entity, raw, as_of_literal(as_of), namespace)


def silver_customers(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF,
                     namespace: str = NAMESPACE) -> DataFrame:
    """Store validated customers (every row kept, four warn rules counted)."""
    return _store_silver(spark, source_dir, "customers", as_of, namespace)


def silver_products(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF,
                    namespace: str = NAMESPACE) -> DataFrame:
    """Store active products only, enriched; warn rules and drops counted."""
    return _store_silver(spark, source_dir, "products", as_of, namespace)


def silver_orders(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF,
                  namespace: str = NAMESPACE) -> DataFrame:
    """Store validated orders (every row kept, seven warn rules counted)."""
    return _store_silver(spark, source_dir, "orders", as_of, namespace)


def silver_order_items(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF,
                       namespace: str = NAMESPACE) -> DataFrame:
    """Store validated order lines (every row kept, seven warn rules counted)."""
    return _store_silver(spark, source_dir, "order_items", as_of, namespace)


# ---------------------------------------------------------------- gold


def _store_gold(spark, source_dir, table, as_of, namespace):
    s = _silver(spark, source_dir, as_of)
    return store_layer_table(build_gold(table, s, as_of_literal(as_of)), table, namespace)


def gold_customer_lifetime_value(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF,
                                 namespace: str = NAMESPACE) -> DataFrame:
    """Store the customer lifetime value mart."""
    return _store_gold(spark, source_dir, "gold_customer_lifetime_value", as_of, namespace)


def gold_product_performance(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF,
                             namespace: str = NAMESPACE) -> DataFrame:
    """Store the product performance mart."""
    return _store_gold(spark, source_dir, "gold_product_performance", as_of, namespace)


def gold_daily_sales_summary(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF,
                             namespace: str = NAMESPACE) -> DataFrame:
    """Store the daily sales mart; returned ascending by day."""
    stored = _store_gold(spark, source_dir, "gold_daily_sales_summary", as_of, namespace)
    return stored.orderBy(F.col("order_date").asc_nulls_first())


def gold_category_performance(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF,
                              namespace: str = NAMESPACE) -> DataFrame:
    """Store the category mart; returned by revenue, descending."""
    stored = _store_gold(spark, source_dir, "gold_category_performance", as_of, namespace)
    return stored.orderBy(F.col("total_revenue").desc_nulls_last())


def customer_order_metrics(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF) -> DataFrame:
    """The nine order measures per buying customer_id, before the customer join."""
    return gold.customer_order_metrics(_silver(spark, source_dir, as_of, ("orders",))["orders"])


def completed_order_lines(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF) -> DataFrame:
    """Silver order lines paired with each of their shipped or delivered orders."""
    s = _silver(spark, source_dir, as_of, ("orders", "order_items"))
    return gold.completed_order_lines(s["order_items"], s["orders"])


def daily_unique_customers(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF) -> DataFrame:
    """Exact distinct buyers per order day."""
    return gold.daily_unique_customers(_silver(spark, source_dir, as_of, ("orders",))["orders"])


# ---------------------------------------------------------------- reports
#
# ``stored`` names a namespace whose stored mart a report reads instead of the feeds.


def _mart(spark, source_dir, table, as_of, stored=None):
    """The mart as stored in the namespace ``stored``, or made from the feeds."""
    if stored:
        return read_layer(use_utc(spark), table, stored)
    return build_gold(table, _silver(spark, source_dir, as_of), as_of_literal(as_of))


def report_segment_summary(spark: SparkSession, source_dir: str | None = None, as_of=REPORTING_CUTOFF, stored: str | None = None) -> DataFrame:
    """Customers, mean lifetime value and mean order count per value segment, highest value first."""
    return reports.report_segment_summary(_mart(spark, source_dir, "gold_customer_lifetime_value", as_of, stored))


def report_daily_trend(spark: SparkSession, source_dir: str | None = None, as_of=REPORTING_CUTOFF, n: int = 30, stored: str | None = None) -> DataFrame:
    """Orders, revenue, average order value and distinct buyers of the ``n`` latest order days."""
    return reports.report_daily_trend(_mart(spark, source_dir, "gold_daily_sales_summary", as_of, stored), n)


def report_recent_days(spark: SparkSession, source_dir: str | None = None, as_of=REPORTING_CUTOFF, n: int = 30, stored: str | None = None) -> DataFrame:
    """Every daily-mart column for the ``n`` latest order days, newest first."""
    return reports.report_recent_days(_mart(spark, source_dir, "gold_daily_sales_summary", as_of, stored), n)


def report_top_products(spark: SparkSession, source_dir: str | None = None, as_of=REPORTING_CUTOFF, n: int = 20, stored: str | None = None) -> DataFrame:
    """The ``n`` active products with the highest completed-order revenue, ties by product_id."""
    return reports.report_top_products(_mart(spark, source_dir, "gold_product_performance", as_of, stored), n)


def report_category_ranking(spark: SparkSession, source_dir: str | None = None, as_of=REPORTING_CUTOFF, stored: str | None = None) -> DataFrame:
    """Categories by revenue, descending, with units sold and stock availability."""
    return reports.report_category_ranking(_mart(spark, source_dir, "gold_category_performance", as_of, stored))


def report_customer_preview(spark: SparkSession, source_dir: str | None = None, as_of=REPORTING_CUTOFF, n: int = 10,
                            order_by=None, stored: str | None = None) -> DataFrame:
    """Ten rows of the lifetime value mart; the first ten under ``order_by`` when given."""
    clv = _mart(spark, source_dir, "gold_customer_lifetime_value", as_of, stored)
    return reports.preview_table(clv, n, order_by, tie_breaker="id")


def custom_metric_payment_month(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF,
                                namespace: str = NAMESPACE) -> DataFrame:
    """Store ``gold_payment_month``: orders and revenue per payment method and month."""
    orders = _silver(spark, source_dir, as_of, ("orders",))["orders"]
    mart = reports.payment_month_metric(orders, as_of_literal(as_of))
    return store_table(mart, "gold_payment_month", namespace, quality="gold",
                       comment="Per payment method and order month: orders and revenue")


def custom_metric_country_segment(spark: SparkSession, source_dir: str | None = None, as_of=REPORTING_CUTOFF, stored: str | None = None) -> DataFrame:
    """Customers and lifetime value per country and value segment."""
    return reports.country_segment_metric(_mart(spark, source_dir, "gold_customer_lifetime_value", as_of, stored))


def reconcile_daily_revenue(spark: SparkSession, source_dir: str | None = None, as_of=REPORTING_CUTOFF, stored: str | None = None) -> DataFrame:
    """Daily-mart order and revenue totals next to the silver orders they come from; both as stored in ``stored`` if given."""
    orders = read_layer(use_utc(spark), "silver_orders", stored) if stored else _silver(spark, source_dir, as_of, ("orders",))["orders"]
    daily = read_layer(spark, "gold_daily_sales_summary", stored) if stored else gold.gold_daily_sales_summary(orders, as_of_literal(as_of))
    return reports.reconcile_daily_revenue(daily, orders)


def reconcile_category_revenue(spark: SparkSession, source_dir: str | None = None, as_of=REPORTING_CUTOFF, stored: str | None = None) -> DataFrame:
    """Category revenue, units and product counts next to the product mart's totals; both marts as stored in ``stored`` if given."""
    products = _mart(spark, source_dir, "gold_product_performance", as_of, stored)
    categories = read_layer(spark, "gold_category_performance", stored) if stored else gold.gold_category_performance(products, as_of_literal(as_of))
    return reports.reconcile_category_revenue(categories, products)


def products_bought_together(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF, n: int = 10) -> DataFrame:
    """Per active product, the ``n`` other products that share the most completed orders with it."""
    s = _silver(spark, source_dir, as_of, ("products", "orders", "order_items"))
    found = baskets.order_products(s["products"], s["order_items"], s["orders"])
    return baskets.top_companions(found, n)


def customer_spend_forecast(spark: SparkSession, source_dir: str, cutoff: str = "2024-10-01 00:00:00", days: int = 90) -> DataFrame:
    """Each customer's forecast spend in the ``days`` from ``cutoff`` on, beside what was then spent."""
    raw = _raw(spark, source_dir, entities=("customers", "orders"))
    return forecast.customer_spend_forecast(raw["customers"], raw["orders"], as_of_literal(cutoff), days)


def restock_plan(spark: SparkSession, source_dir: str, cutoff: str = "2024-10-01 00:00:00", days: int = 28) -> DataFrame:
    """Each active product's forecast sales in the ``days`` from ``cutoff`` on, and the units its stock falls short."""
    raw = _raw(spark, source_dir, entities=("products", "orders", "order_items"))
    lines = current_state.deduplicate_rows(raw["order_items"])
    return forecast.restock_plan(silver.active_products(raw["products"]), raw["orders"], lines, as_of_literal(cutoff), days)


def customer_monthly_features(spark: SparkSession, source_dir: str, first: str = "2024-02-01 00:00:00", months: int = 11) -> DataFrame:
    """What was known of each customer at the start of ``months`` months from ``first`` on, and whether they then bought."""
    raw = _raw(spark, source_dir, entities=("customers", "orders"))
    snapshots = [as_of_literal(first) + F.make_ym_interval(F.lit(0), F.lit(n)) for n in range(months)]
    return features.customer_monthly_features(raw["customers"], raw["orders"], snapshots)


def active_customers(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF, namespace: str = NAMESPACE) -> DataFrame:
    """Store ``gold_daily_buyers`` and count distinct buyers per day, week, 30 days, month and year so far from it."""
    buyers = activity.daily_buyers(_silver(spark, source_dir, as_of, ("orders",))["orders"])
    stored = store_table(buyers, "gold_daily_buyers", namespace, quality="gold", comment="Distinct buyers of each order day", layout=("order_date",))
    return activity.active_customers(stored)


# ---------------------------------------------------------------- quality


def _violations(spark, source_dir, entity):
    raw = _raw(spark, source_dir, entities=(entity,))[entity]
    return quality.violation_counts(raw, quality.RULES_BY_TABLE[f"silver_{entity}"])


def quality_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the four customer rules over the whole customer feed."""
    return _violations(spark, source_dir, "customers")


def quality_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the four product warn rules and the active-only drop rule."""
    return _violations(spark, source_dir, "products")


def quality_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the seven order rules over the whole order feed."""
    return _violations(spark, source_dir, "orders")


def quality_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the seven order-line rules over the whole line feed."""
    return _violations(spark, source_dir, "order_items")


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passed and failed counts of all 23 rules over the raw feeds."""
    raw = _raw(spark, source_dir)
    out = None
    for entity in ENTITIES:
        table = f"silver_{entity}"
        part = quality.rule_outcomes(raw[entity], table, quality.RULES_BY_TABLE[table])
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_invalid_rows(spark: SparkSession, source_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Split every feed into ``clean_<feed>`` and ``quarantine_<feed>``, and list the quarantined rows.

    A row that breaks any rule of its feed is quarantined, whatever the rule's
    action, and keeps all its columns next to the names of the rules it broke.
    """
    raw, out = _raw(spark, source_dir), None
    for entity in ENTITIES:
        table = f"silver_{entity}"
        checked = raw[entity].withColumn("failed_rules", quality.failed_rules(quality.RULES_BY_TABLE[table]))
        store_table(checked.where(F.size("failed_rules") == 0).drop("failed_rules"), f"clean_{entity}", namespace,
                    comment=f"Rows of {entity} that pass every quality rule")
        broken = store_table(checked.where(F.size("failed_rules") > 0), f"quarantine_{entity}", namespace,
                             comment=f"Rows of {entity} that break quality rules, with the rules' names")
        part = broken.select(F.lit(table).alias("table_name"), F.col("id").cast("bigint").alias("id"), "failed_rules")
        out = part if out is None else out.unionByName(part)
    return out


def expect_fail_orders(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF,
                       namespace: str = NAMESPACE, target: str = "silver_orders_enforced") -> DataFrame:
    """Silver orders with the seven order rules enforced as fatal.

    Every rule is checked before anything is written; a violation raises
    :class:`shopflow.operators.quality.QualityRuleViolation` naming each
    violated rule and its count, and the existing target stays as it was.
    """
    raw = _raw(spark, source_dir, entities=("orders",))["orders"]
    quality.expect_fail(raw, quality.with_action(quality.ORDER_RULES, quality.FAIL), "silver_orders")
    return store_table(silver.silver_orders(raw, as_of_literal(as_of)), target, namespace,
                       quality="silver", comment=COMMENTS["silver_orders"])


def referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows and orphaned child rows for each of the three foreign keys."""
    return integrity.referential_integrity(_raw(spark, source_dir))


def orphan_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose non-null order_id matches no order, every column kept."""
    raw = _raw(spark, source_dir, entities=("orders", "order_items"))
    return integrity.orphan_rows(raw["order_items"], "order_id", raw["orders"], "order_id")


def dropped_inactive_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows the active-only rule removes (is_active not exactly 'Y')."""
    return silver.inactive_products(_raw(spark, source_dir, entities=("products",))["products"])


def amount_identity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows checked and rows breaking each stored order and line amount identity."""
    raw = _raw(spark, source_dir, entities=("orders", "order_items"))
    return integrity.amount_identity_check(raw["orders"], raw["order_items"])


def late_landing_summary(spark: SparkSession, source_dir: str, late_after_hours: float = 24.0) -> DataFrame:
    """Per order day: order rows landed, how many landed late, and the longest delay."""
    orders = _raw(spark, source_dir, entities=("orders",))["orders"]
    return integrity.late_landing_summary(orders, late_after_hours)


def customer_reregistrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account keys that appear on more than one customer registration."""
    return integrity.customer_reregistrations(_raw(spark, source_dir, entities=("customers",))["customers"])


def category_monthly_revenue(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF) -> DataFrame:
    """Completed-order units and revenue per category and order month (active products)."""
    s = _silver(spark, source_dir, as_of, ("products", "orders", "order_items"))
    return gold.category_monthly_revenue(s["products"], s["order_items"], s["orders"], as_of_literal(as_of))


def customer_cohort_activity(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF) -> DataFrame:
    """Active buyers per first-order month and order month, with cohort sizes."""
    return gold.customer_cohort_activity(_silver(spark, source_dir, as_of, ("orders",))["orders"])


# ---------------------------------------------------------------- current state


def orders_current_state(spark: SparkSession, source_dir: str, namespace: str = NAMESPACE,
                         target: str | None = None) -> DataFrame:
    """Merge the order feed under ``source_dir`` into ``target``, keeping each
    order's latest landing.

    Stored orders always stay: name one ``target`` to merge several folders
    into it. By default every folder has a table of its own.
    """
    batch = _raw(spark, source_dir, entities=("orders",))["orders"]
    own = f"orders_current_state_{zlib.crc32(source_dir.rstrip('/').encode()):08x}"
    return merge_orders_batch(spark, batch, namespace, target or own)


def merge_orders_batch(spark: SparkSession, batch: DataFrame, namespace: str = NAMESPACE,
                       target: str = "orders_current_state") -> DataFrame:
    """Upsert one batch of order landings into the current-state table."""
    fq = f"{namespace}.{target}"
    existing = spark.table(fq) if spark.catalog.tableExists(fq) else None
    merged = current_state.merge_latest(existing, batch, "order_id", "landed_ts")
    return store_table(merged, target, namespace, quality="silver",
                       comment="Latest landed version of each order", layout=("order_id",), reuse_input=True)


def orders_current_state_gold(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF, namespace: str = NAMESPACE) -> DataFrame:
    """Store ``gold_current_daily_sales``: daily sales over all landed rows and over the latest version of each order."""
    raw, t = _raw(spark, source_dir, entities=("orders",))["orders"], as_of_literal(as_of)
    latest = current_state.latest_versions(raw, "order_id", "landed_ts")
    landed, current = (gold.gold_daily_sales_summary(silver.silver_orders(rows, t), t) for rows in (raw, latest))
    return store_table(reports.current_and_landed_sales(landed, current), "gold_current_daily_sales", namespace, quality="gold",
                       comment="Per order day: sales over all landed rows and over the latest version of each order")


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed version of each order, with the status it moved from."""
    return current_state.status_history(_raw(spark, source_dir, entities=("orders",))["orders"])


def order_items_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line feed with exact re-sent copies removed."""
    return current_state.deduplicate_rows(_raw(spark, source_dir, entities=("order_items",))["order_items"])


# ---------------------------------------------------------------- refresh


def refresh_all(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF, namespace: str = NAMESPACE,
                fmt: str = "parquet", layout: str = LANDING_LAYOUT, table_fmt: str = "parquet") -> DataFrame:
    """Rebuild all twelve tables in order; each layer reads the stored one before it.

    Feeds are read as ``fmt`` from ``layout``; tables are stored as ``table_fmt``.

    Returns one row per table: ``table_name``, ``layer``, ``row_count``. One
    ``as_of`` stamps every table, so a rerun gives identical rows.
    """
    t = as_of_literal(as_of)
    raw = _raw(spark, source_dir, fmt, layout)
    bounds = {}
    for entity in ENTITIES:
        # Silver layouts over several columns get their bucket bounds from
        # the bronze write, which reads those columns anyway.
        later = TABLE_LAYOUTS[f"silver_{entity}"]
        gather = (Observation(), later) if len(later) > 1 else None
        store_layer_table(raw[entity], f"bronze_{entity}", namespace, gather_bounds=gather, fmt=table_fmt)
        if gather is not None:
            bounds[entity] = bounds_from(gather[0].get, later)
    s = {}
    for entity in ENTITIES:
        bronze = read_layer(spark, f"bronze_{entity}", namespace)
        s[entity] = store_silver_table(entity, bronze, t, namespace, bounds=bounds.get(entity), fmt=table_fmt)
    perf = None
    for table in TABLES[8:]:
        mart = build_gold(table, s, t, product_performance=perf)
        stored = store_layer_table(mart, table, namespace, fmt=table_fmt)
        if table == "gold_product_performance":
            perf = stored
    return count_tables(spark, namespace)


def audit_tables(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF, namespace: str = NAMESPACE,
                 fmt: str = "parquet", layout: str = LANDING_LAYOUT) -> DataFrame:
    """Compare each stored table row by row with what the layer before it gives for ``as_of``.

    Bronze is compared with the feeds, silver with stored bronze, and gold
    with the stored tables it is built from; a missing table counts as empty.
    Returns one row per table with its missing and unexpected rows; nothing is
    changed.
    """
    raw, t = _raw(spark, source_dir, fmt, layout), as_of_literal(as_of)
    silver_like, out = silver_frames(raw, t), None

    def found(table: str, like: DataFrame) -> DataFrame:
        return read_layer(spark, table, namespace) if spark.catalog.tableExists(f"{namespace}.{table}") else like.where("false")

    bronze = {e: found(f"bronze_{e}", raw[e]) for e in ENTITIES}
    stored = {e: found(f"silver_{e}", silver_like[e]) for e in ENTITIES}
    expected = {f"bronze_{e}": raw[e] for e in ENTITIES} | {f"silver_{e}": df for e, df in silver_frames(bronze, t).items()}
    for table in TABLES[8:]:
        products = found("gold_product_performance", expected["gold_product_performance"]) if table == "gold_category_performance" else None
        expected[table] = build_gold(table, stored, t, products)
    for table in TABLES:
        part = audit.compare_rows(found(table, expected[table]), expected[table]).select(F.lit(table).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def audit_stored_tables(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF, namespace: str = "retail_audited") -> DataFrame:
    """Rebuild the twelve tables and audit what was stored."""
    refresh_all(spark, source_dir, as_of, namespace)
    return audit_tables(spark, source_dir, as_of, namespace)


#: Each dashboard report with the mart it reads.
REPORTS = {
    "report_segment_summary": ("gold_customer_lifetime_value", reports.report_segment_summary),
    "report_daily_trend": ("gold_daily_sales_summary", reports.report_daily_trend),
    "report_recent_days": ("gold_daily_sales_summary", reports.report_recent_days),
    "report_top_products": ("gold_product_performance", reports.report_top_products),
    "report_category_ranking": ("gold_category_performance", reports.report_category_ranking),
    "report_customer_preview": ("gold_customer_lifetime_value", reports.preview_table),
}


def store_reports(spark: SparkSession, namespace: str = NAMESPACE) -> DataFrame:
    """Store the six dashboard reports, made from the namespace's stored marts alone.

    Returns one row per report: ``report_name``, ``source_table``, ``row_count``.
    """
    use_utc(spark)
    out = None
    for name, (source, make) in REPORTS.items():
        stored = store_table(make(read_layer(spark, source, namespace)), name, namespace, quality="gold",
                             comment=f"Dashboard report over {source}")
        part = stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report_name"), F.lit(source).alias("source_table"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def publish_reports(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF, namespace: str = NAMESPACE) -> DataFrame:
    """Rebuild the twelve tables, then store the dashboard reports over the new marts."""
    refresh_all(spark, source_dir, as_of, namespace)
    return store_reports(spark, namespace)


def publish_tables(spark: SparkSession, source_dir: str, schema: str = "retail", environment: str = "dev",
                   as_of=REPORTING_CUTOFF) -> DataFrame:
    """Rebuild the twelve tables into ``<schema>_<environment>`` and list them
    with their ``quality`` property, comment and row count."""
    namespace = environment_namespace(schema, environment)
    refresh_all(spark, source_dir, as_of, namespace)
    return list_published(spark, namespace)


def publish_tables_prod(spark: SparkSession, source_dir: str, schema: str = "retail", as_of=REPORTING_CUTOFF) -> DataFrame:
    """Publish into the development and the production namespace and list the latter's tables.

    The tables are built once, for development, and copied to production.
    ``separate`` tells whether no development table uses the same files.
    """
    source, target = (environment_namespace(schema, env) for env in ("dev", "prod"))
    refresh_all(spark, source_dir, as_of, source)
    copy_layer_tables(spark, source, target)
    dev, prod = ({t: table_details(spark, f"{namespace}.{t}")["Location"] for t in TABLES} for namespace in (source, target))
    return list_published(spark, target).withColumn("separate", F.col("table_name").isin([t for t in TABLES if prod[t] not in dev.values()]))


# ---------------------------------------------------------------- layout


def rewrite_clustered(spark: SparkSession, table: str, cols, files: int | None = None,
                      namespace: str = NAMESPACE) -> DataFrame:
    """Rewrite an existing table clustered on ``cols``; rows and properties are kept."""
    fq = f"{namespace}.{table}"
    props = {k: v for k, v in table_properties(spark, fq).items() if not k.startswith("transient")}
    return store_table(spark.table(fq), table, namespace, layout=cols, files=files, properties=props)


def zorder_silver_orders(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF,
                         files: int | None = None, namespace: str = NAMESPACE) -> DataFrame:
    """Store silver orders clustered jointly on order_id, customer_id and order_ts."""
    raw = _raw(spark, source_dir, entities=("orders",))["orders"]
    return store_silver_table("orders", raw, as_of_literal(as_of), namespace, files=files)


def zorder_silver_products(spark: SparkSession, source_dir: str, as_of=REPORTING_CUTOFF,
                           files: int | None = None, namespace: str = NAMESPACE) -> DataFrame:
    """Store silver products clustered jointly on product_id and category."""
    raw = _raw(spark, source_dir, entities=("products",))["products"]
    return store_silver_table("products", raw, as_of_literal(as_of), namespace, files=files)
