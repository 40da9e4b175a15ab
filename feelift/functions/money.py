"""Column expressions for per-order fees, revenue and profit.

The expressions read columns of the order table: the ``_cdwh`` suffix marks an amount from the finance
record and ``_pd`` one from the shop system. Null amounts propagate to the result unless a fallback
is defined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from feelift.functions.decimals import to_decimal, round_half_up

# Regions whose shop system records the delivery fee actually paid.
SHOP_SYSTEM_REGIONS = ("Europe", "Asia")


def _is_fee_covered() -> Column:
    """Return true if a discount or voucher covered the delivery fee, false if neither did, and null if unknown."""
    return col("is_delivery_fee_covered_by_discount") | col(
        "is_delivery_fee_covered_by_voucher"
    )


def _min_order_shortfall() -> Column:
    """Return the minimum order value minus the basket value."""
    return col("mov_local") - col("gfv_local")


def _convert_currency(local_amount: Column, currency: str) -> Column:
    return (
        local_amount
        if currency == "local"
        else try_divide(local_amount, "exchange_rate")
    )


def _delivery_fee_revenue(currency: str) -> Column:
    """Return the fee recorded by the shop system, falling back to the quoted fee (zero if it was covered)."""
    quoted_fee = when(_is_fee_covered(), 0.0).otherwise(
        col(f"dps_delivery_fee_{currency}")
    )
    return coalesce(
        _convert_currency(col("delivery_fee_local_pd"), currency), quoted_fee
    )


def commission_rate() -> Column:
    """Return the commission as a fraction of its base, or null if the base is zero."""
    return round_half_up(
        try_divide(to_decimal("commission_local"), to_decimal("commission_base_local"))
    )


def small_order_fee() -> Column:
    """Return zero if the basket meets the minimum, otherwise the fee charged, falling back to the shortfall."""
    return when(_min_order_shortfall() <= 0, 0.0).otherwise(
        coalesce("sof_cdwh", _min_order_shortfall())
    )


def paid_delivery_fee(region: Column) -> Column:
    """Return the delivery fee paid by the customer, using the source that is reliable in the entity's region."""
    order_fee = when(~_is_fee_covered(), col("delivery_fee_local")).otherwise(0.0)
    return when(region.isin(*SHOP_SYSTEM_REGIONS), _delivery_fee_revenue("local")).when(
        region.isNotNull(), order_fee
    )


def voucher_flag() -> Column:
    """Label an order by voucher use. It counts as having no voucher only if both coverage flags are false, not null."""
    return when(~_is_fee_covered(), "No DF Voucher").otherwise("DF Voucher")


def subscription_flag() -> Column:
    """Label an order by whether it had free delivery through a subscription."""
    is_subscription_order = col("is_free_delivery_subscription_order")
    return when(is_subscription_order, "Subscription FD Order").otherwise(
        "Non-Subscription FD Order"
    )


def revenue(currency: str) -> Column:
    """Return the marketplace's revenue from the customer and vendor, in ``local`` currency or ``eur``.

    Unlike ``small_order_fee``, this includes a small-order fee charged on a basket above the
    minimum, because the money was collected.
    """
    shortfall = when(
        _min_order_shortfall() > 0, _convert_currency(_min_order_shortfall(), currency)
    ).otherwise(0.0)
    small_order_charge = coalesce(
        _convert_currency(col("sof_cdwh"), currency), shortfall
    )
    service_fee = coalesce(
        _convert_currency(col("service_fee_local"), currency), lit(0.0)
    )
    commission = col(f"commission_{currency}")
    flash_offer_fee = col(f"joker_vendor_fee_{currency}")
    return (
        _delivery_fee_revenue(currency)
        + commission
        + flash_offer_fee
        + service_fee
        + small_order_charge
    )


def gross_profit(order_revenue: Column, currency: str) -> Column:
    """Return revenue minus delivery cost, or null if the cost is not yet known."""
    return order_revenue - _convert_currency(col("delivery_costs_local"), currency)
