"""The nine-measure ad funnel.

Measures, in report order: raw, valid and ad requests; impressions; clicks;
bids; wins; ad spend; ad cost.  Two rule sets exist:

* ``independent`` tests every measure on its own, so a billed row that bids
  and wins counts as both a bid and a win;
* ``exclusive`` makes a billed row a bid, else a win (with an order id),
  else a payment, so it adds to only one of the last three groups.

Money is summed in double precision, so prices of any size count, and NaN and
infinities follow floating-point rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.schema import COUNT_MEASURES, MEASURES

RULE_SETS = ("independent", "exclusive")


def _flags(rules: str) -> tuple[dict[str, Column], dict[str, tuple[Column, str]]]:
    if rules not in RULE_SETS:
        raise ValueError(f"rules must be one of {RULE_SETS}, not {rules!r}")
    mode, node = F.col("requestmode"), F.col("processnode")
    effective = F.col("iseffective") == 1
    billed = effective & (F.col("isbilling") == 1)
    bid = F.col("isbid") == 1
    won = F.col("iswin") == 1
    has_order = F.col("adorderid") != 0
    if rules == "independent":
        counts = {
            "raw_requests": (mode == 1) & (node >= 1),
            "valid_requests": (mode == 1) & (node >= 2),
            "ad_requests": (mode == 1) & (node == 3),
            "impressions": (mode == 2) & effective,
            "clicks": (mode == 3) & effective,
            "bids": billed & bid,
            "wins": billed & won & has_order,
        }
        paid = billed & won
    else:
        counts = {
            "raw_requests": (mode == 1) & node.isin(1, 2, 3),
            "valid_requests": (mode == 1) & node.isin(2, 3),
            "ad_requests": (mode == 1) & (node == 3),
            "impressions": (mode == 2) & effective,
            "clicks": (mode == 3) & effective,
            "bids": billed & bid,
            "wins": billed & ~bid & won & has_order,
        }
        paid = billed & ~bid & won & ~has_order
    money = {"ad_spend": (paid, "winprice"), "ad_cost": (paid, "adpayment")}
    return counts, money


def money_sum(cond: Column, price: Column) -> Column:
    """Sum of ``price / 1000`` over rows where ``cond`` holds; 0 for no rows."""
    return F.coalesce(F.sum(F.when(cond, price / 1000)), F.lit(0.0))


def funnel_aggregates(rules: str = "exclusive") -> list[Column]:
    """The nine aggregate expressions of a funnel, named as the measures."""
    counts, money = _flags(rules)
    aggs = [F.count_if(counts[name]).alias(name) for name in COUNT_MEASURES]
    for name, (cond, price) in money.items():
        aggs.append(money_sum(cond, F.col(price)).alias(name))
    return aggs


def funnel_report(log: DataFrame, by: Sequence[str | Column], rules: str = "exclusive") -> DataFrame:
    """Sum the nine measures per group of ``by``; one row per distinct key.

    NULL keys form their own group.  The aggregation has a partial phase
    before the shuffle, so each task sends one row per key it saw."""
    return log.groupBy(*by).agg(*funnel_aggregates(rules))


def funnel_columns(keys: Sequence[str]) -> list[str]:
    return [*keys, *MEASURES]
