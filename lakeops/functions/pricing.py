"""Column expressions that price a logged SQL request.

The workspace bills every request for at least ``MIN_BILLABLE_MB`` megabytes and charges
``USD_PER_MB`` per billable megabyte. All arithmetic is exact decimal arithmetic so that
totals do not drift with floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Billing constants of the request log: 10 MB minimum, 0.00005 USD per MB
# (50 USD per 1,000,000 MB; 0.000005 would be the 5 USD per TB some docs quote).
MIN_BILLABLE_MB = 10
USD_PER_MB = Decimal("0.00005")

COST_TYPE = "decimal(19,7)"
TOTAL_COST_TYPE = "decimal(38,7)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def billable_mb(mb: Column | str, minimum: int = MIN_BILLABLE_MB) -> Column:
    """MB raised to the billing minimum. Null stays null (``greatest`` would make it 10)."""
    mb = _col(mb).cast("bigint")
    return F.when(mb < minimum, F.lit(minimum).cast("bigint")).otherwise(mb)


def cost_usd(billable: Column | str, usd_per_mb: Decimal = USD_PER_MB,
             out_type: str = COST_TYPE) -> Column:
    """Price of ``billable`` MB as an exact decimal."""
    return (_col(billable) * F.lit(Decimal(usd_per_mb))).cast(out_type)


def request_cost(mb: Column | str, minimum: int = MIN_BILLABLE_MB,
                 usd_per_mb: Decimal = USD_PER_MB) -> Column:
    """Cost of one request from its processed MB; null MB gives null."""
    return cost_usd(billable_mb(mb, minimum), usd_per_mb)


def total_cost(mb: Column | str, minimum: int = MIN_BILLABLE_MB,
               usd_per_mb: Decimal = USD_PER_MB) -> Column:
    """Aggregate: cost of the summed billable MB of a group, 0 when no MB is known."""
    billable = F.coalesce(F.sum(billable_mb(mb, minimum)), F.lit(0).cast("bigint"))
    return cost_usd(billable, usd_per_mb, TOTAL_COST_TYPE)


def duration_sec(ms: Column | str) -> Column:
    """Milliseconds to seconds, rounded half up to two places (exact decimal)."""
    return (_col(ms).cast("bigint") * F.lit(Decimal("0.001"))).cast("decimal(12,2)")


def elapsed_div_60(ms: Column | str) -> Column:
    """Integer division of the elapsed milliseconds by 60, truncated toward zero."""
    c = _col(ms).cast("bigint")
    return F.when(c.isNotNull(), (c - c % 60) / 60).cast("bigint")
