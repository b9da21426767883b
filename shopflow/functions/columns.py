"""Scalar column functions of the retail model.

All functions take and return ``Column`` objects built from
``pyspark.sql.functions``, so they stay inside whole-stage codegen.
Calendar functions render in the session time zone; the jobs in
``shopflow.plans`` pin it to UTC.

Bucket rules take the first matching threshold; a NULL input matches no
threshold and falls through to the last label.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_literal(as_of: _dt.datetime | str | None) -> Column:
    """The run time as a timestamp column.

    ``None`` means "now" (the query's current timestamp). A string is parsed
    as a timestamp in the session zone; a naive ``datetime`` is taken as UTC.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


# ---------------------------------------------------------------- customers


def email_address(first: ColumnOrName, last: ColumnOrName, domain: str = "example.com") -> Column:
    """Lower-cased ``first.last@domain``; NULL when either name is NULL."""
    return F.lower(F.concat(_col(first), F.lit("."), _col(last), F.lit("@" + domain)))


def email_domain(email: ColumnOrName, max_chars: int = 100) -> Column:
    """Up to ``max_chars`` characters after the first ``@``.

    Without an ``@`` the address is returned from its first character, so
    ``a@b@c`` gives ``b@c`` and ``no-at`` gives ``no-at``. Nothing is trimmed.
    """
    e = _col(email)
    return e.substr(F.instr(e, "@") + 1, F.lit(max_chars))


def account_age_days(created_ts: ColumnOrName, as_of: Column) -> Column:
    """Calendar days from the sign-up date to the run date."""
    return F.datediff(as_of, _col(created_ts))


# ---------------------------------------------------------------- products


def price_category(unit_price: ColumnOrName) -> Column:
    """budget below 20, mid-range below 100, premium below 500, else luxury."""
    p = _col(unit_price)
    return (
        F.when(p < 20, "budget")
        .when(p < 100, "mid-range")
        .when(p < 500, "premium")
        .otherwise("luxury")
    )


def stock_status(stock_quantity: ColumnOrName) -> Column:
    """out_of_stock at 0, low_stock below 10 (negatives included), else in_stock."""
    s = _col(stock_quantity)
    return F.when(s == 0, "out_of_stock").when(s < 10, "low_stock").otherwise("in_stock")


# ---------------------------------------------------------------- orders


def order_calendar(order_ts: ColumnOrName) -> dict[str, Column]:
    """The four calendar keys of an order, as strings.

    ``order_quarter`` is the year and the two-digit quarter, so May 2024 is
    ``2024-02``. Formatting a time is slow, so it is done once and the other
    keys are cut from the day.
    """
    ts = _col(order_ts)
    day = F.date_format(ts, "yyyy-MM-dd")
    year, month = (F.left(day, F.length(day) - n) for n in (6, 3))
    return {
        "order_date": day,
        "order_year": year,
        "order_month": month,
        "order_quarter": F.concat(year, F.lit("-0"), F.quarter(ts).cast("string")),
    }


def fulfillment_days(order_ts: ColumnOrName, shipped_ts: ColumnOrName) -> Column:
    """Midnights between order and shipment; NULL when unshipped, may be negative."""
    return F.datediff(_col(shipped_ts), _col(order_ts))


def order_size(total_amount: ColumnOrName) -> Column:
    """small below 50, medium below 200, large below 500, else xlarge."""
    t = _col(total_amount)
    return (
        F.when(t < 50, "small")
        .when(t < 200, "medium")
        .when(t < 500, "large")
        .otherwise("xlarge")
    )


def customer_segment(lifetime_value: ColumnOrName) -> Column:
    """VIP above 5000, High Value above 1000, Medium Value above 500, else Low Value."""
    v = _col(lifetime_value)
    return (
        F.when(v > 5000, "VIP")
        .when(v > 1000, "High Value")
        .when(v > 500, "Medium Value")
        .otherwise("Low Value")
    )


# ---------------------------------------------------------------- amounts


def round_money(c: ColumnOrName) -> Column:
    """Round half away from zero to cents."""
    return F.round(_col(c), 2)


def money_ratio(numerator: ColumnOrName, denominator: ColumnOrName, dtype: str) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 places.

    NULL when the divisor is 0 or NULL, so a bad row never stops a run.
    Integer operands are widened to decimals first, so the division is exact
    to far more digits than the rounding needs.
    """
    return F.round(F.try_divide(_col(numerator), _col(denominator)), 2).cast(dtype)


def count_percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole * 100`` for two counts, rounded to 2 places, as double.

    Computed in decimal so ties round the same way on every engine.
    """
    num = _col(part).cast("decimal(20,0)") * 100
    return F.round(F.try_divide(num, _col(whole).cast("decimal(20,0)")), 2).cast("double")


def mean_rounded(total: ColumnOrName, count: ColumnOrName) -> Column:
    """A count-weighted mean rounded half away from zero to 2 places, as double."""
    return F.round(
        F.try_divide(_col(total).cast("decimal(20,0)"), _col(count).cast("decimal(20,0)")), 2
    ).cast("double")


def order_amounts(subtotal: ColumnOrName, shipping_cost: ColumnOrName) -> dict[str, Column]:
    """Tax at 8% of the subtotal, rounded to cents, and the order total."""
    sub = _col(subtotal)
    tax = F.round(sub * F.lit(0.08).cast("decimal(3,2)"), 2).cast("decimal(10,2)")
    total = (sub + tax + _col(shipping_cost)).cast("decimal(10,2)")
    return {"tax_amount": tax, "total_amount": total}


def line_amounts(
    quantity: ColumnOrName, unit_price: ColumnOrName, discount_pct: ColumnOrName
) -> dict[str, Column]:
    """Line total, discount (0.00 without a fraction) and final amount of a line."""
    line_total = (_col(quantity) * _col(unit_price)).cast("decimal(10,2)")
    discount = F.when(
        _col(quantity).isNotNull(),
        F.coalesce(F.round(line_total * _col(discount_pct), 2), F.lit(0).cast("decimal(10,2)")),
    ).cast("decimal(10,2)")
    final = (line_total - discount).cast("decimal(10,2)")
    return {"line_total": line_total, "discount_amount": discount, "final_amount": final}


def effective_unit_price(final_amount: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Final amount per unit, to cents; NULL for a zero or NULL quantity."""
    return money_ratio(final_amount, quantity, "decimal(11,2)")


def has_discount(discount_amount: ColumnOrName) -> Column:
    """TRUE when the discount is above 0, otherwise FALSE; never NULL."""
    return F.coalesce(_col(discount_amount) > 0, F.lit(False))
