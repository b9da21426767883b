"""Named data-quality rules and their three actions.

A rule is a name, a SQL predicate and an action:

* ``warn``  count the violations and keep every row;
* ``drop``  remove violating rows;
* ``fail``  abort before anything is written if any row violates.

A row passes a rule only when the predicate is TRUE. FALSE and NULL are both
violations, for every action.

Counting is a single aggregation of ``count_if`` expressions: each task
counts its own rows and only one small row per task is shuffled, so the cost
is one scan whatever the data size. During a write the same expressions ride
along on the write itself through ``DataFrame.observe``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

WARN = "warn"
DROP = "drop"
FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate with the action taken on rows that break it."""

    name: str
    predicate: str
    action: str = WARN

    def passes(self) -> Column:
        """TRUE only when the predicate is TRUE; NULL counts as a failure."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    def violations(self) -> Column:
        """Number of rows that break the rule, as an aggregate expression."""
        return F.count_if(~self.passes()).alias(self.name)


# The 23 rules of the retail model, per silver table: name, SQL predicate, action.
CUSTOMER_RULES: tuple[Rule, ...] = (
    Rule("valid_customer_id", "customer_id IS NOT NULL"),
    Rule("valid_email", "email IS NOT NULL AND email LIKE '%@%'"),
    Rule("valid_country", "country IS NOT NULL"),
    Rule("valid_created_timestamp", "account_created_ts IS NOT NULL"),
)

PRODUCT_RULES: tuple[Rule, ...] = (
    Rule("valid_product_id", "product_id IS NOT NULL"),
    Rule("valid_sku", "product_sku IS NOT NULL"),
    Rule("valid_price", "unit_price > 0"),
    Rule("valid_stock", "stock_quantity >= 0"),
    Rule("active_products_only", "is_active = 'Y'", DROP),
)

ORDER_RULES: tuple[Rule, ...] = (
    Rule("valid_order_id", "order_id IS NOT NULL"),
    Rule("valid_customer_id", "customer_id IS NOT NULL"),
    Rule("valid_order_timestamp", "order_ts IS NOT NULL"),
    Rule("valid_amounts", "total_amount > 0 AND subtotal > 0"),
    Rule("valid_tax", "tax_amount >= 0"),
    Rule("valid_shipping", "shipping_cost >= 0"),
    Rule("valid_shipped_timestamp", "shipped_ts IS NULL OR shipped_ts >= order_ts"),
)

ORDER_ITEM_RULES: tuple[Rule, ...] = (
    Rule("valid_order_item_id", "order_item_id IS NOT NULL"),
    Rule("valid_order_id", "order_id IS NOT NULL"),
    Rule("valid_product_id", "product_id IS NOT NULL"),
    Rule("valid_quantity", "quantity > 0"),
    Rule("valid_unit_price", "unit_price > 0"),
    Rule("valid_line_total", "line_total > 0"),
    Rule("valid_discount", "discount_amount >= 0"),
)

RULES_BY_TABLE: dict[str, tuple[Rule, ...]] = {
    "silver_customers": CUSTOMER_RULES,
    "silver_products": PRODUCT_RULES,
    "silver_orders": ORDER_RULES,
    "silver_order_items": ORDER_ITEM_RULES,
}


class QualityRuleViolation(RuntimeError):
    """Raised by the fail action; carries the violated rules and their counts."""

    def __init__(self, table: str, counts: dict[str, int]):
        self.table = table
        self.counts = dict(counts)
        listing = ", ".join(f"{name}={n}" for name, n in self.counts.items())
        super().__init__(f"quality rules failed for {table}: {listing}")


def with_action(rules: Iterable[Rule], action: str) -> tuple[Rule, ...]:
    """The same predicates under another action, e.g. to enforce warn rules."""
    return tuple(Rule(r.name, r.predicate, action) for r in rules)


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row: the number of violating rows per rule, named after the rule."""
    return df.agg(*[r.violations() for r in rules])


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules that a row breaks, in alphabetical order; empty for a clean row."""
    ordered = sorted(rules, key=lambda r: r.name)
    return F.array_compact(F.array(*[F.when(~r.passes(), F.lit(r.name)) for r in ordered]))


def rule_outcomes(df: DataFrame, table_name: str, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """One row per rule (and value of the ``by`` columns): table, rule, action, passed and failed row counts.

    A single aggregate computes every count; ``stack`` then turns the one
    wide row into a row per rule.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(~r.passes()).alias(f"__f{i}") for i, r in enumerate(rules)
    ]
    wide = df.groupBy(*by).agg(*aggs)
    pairs = ", ".join(
        f"'{r.name}', '{r.action}', __f{i}" for i, r in enumerate(rules)
    )
    long = wide.selectExpr(
        *by, "__rows", f"stack({len(rules)}, {pairs}) AS (rule_name, action, failed)"
    )
    return long.select(
        *by,
        F.lit(table_name).alias("table_name"),
        "rule_name",
        "action",
        (F.col("__rows") - F.col("failed")).cast("bigint").alias("passed"),
        F.col("failed").cast("bigint").alias("failed"),
    )


def expect_warn(df: DataFrame, rules: Sequence[Rule], observation: Observation | None = None):
    """Keep every row and count violations while the result is computed.

    Returns ``(df, observation)``; ``observation.get`` holds the counts (plus
    ``rows``) once an action such as a write has run on the returned frame.
    The counts are those of the first action, so observe where that action
    reads each row once: above a range-partition shuffle, not below it, since
    Spark samples the shuffle's input in a pass of its own.
    """
    obs = observation or Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *[r.violations() for r in rules])
    return observed, obs


def expect_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Remove rows that do not pass every rule (NULL does not pass).

    A filter already drops rows whose condition is NULL, so the plain
    predicates are used: that keeps them simple enough to reach the Parquet
    scan as pushed filters.
    """
    out = df
    for r in rules:
        out = out.filter(F.expr(r.predicate))
    return out


def expect_fail(df: DataFrame, rules: Sequence[Rule], table_name: str) -> None:
    """Raise :class:`QualityRuleViolation` if any row breaks any rule.

    Run this before writing, so a failure leaves the stored table untouched.
    """
    row = violation_counts(df, rules).first()
    failed = {r.name: int(row[r.name]) for r in rules if row[r.name]}
    if failed:
        raise QualityRuleViolation(table_name, failed)


def apply_rules(df: DataFrame, rules: Sequence[Rule], table_name: str):
    """Apply each rule's action: fail rules are checked first, warn and drop
    rules are counted on the input (before any drop), then drop rules filter.

    Returns ``(df, observation)`` as :func:`expect_warn` does.
    """
    fatal = [r for r in rules if r.action == FAIL]
    if fatal:
        expect_fail(df, fatal, table_name)
    counted = [r for r in rules if r.action in (WARN, DROP)]
    observed, obs = expect_warn(df, counted)
    drops = [r for r in rules if r.action == DROP]
    return (expect_drop(observed, drops) if drops else observed), obs
