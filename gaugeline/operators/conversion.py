"""Match clicks to purchases by the same user without materializing click-purchase pairs.

A guest account can hold a large share of both event types, so a join on that skewed key would grow quadratically.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    struct,
)

from gaugeline.functions.clock import (
    HOUR,
    MICROSECOND,
    MINUTE,
    ceil_to,
    to_micros,
    add_duration,
)
from gaugeline.functions.exact import round_ratio
from gaugeline.operators.history import History, total
from gaugeline.operators.lookup import lookup_join
from gaugeline.operators.shop import (
    CLICKS,
    PURCHASES,
    REFRESH_TICKS,
    filter_topics,
    or_zero,
)
from gaugeline.operators.ticks import Ticks

MATCH_TOLERANCE = 30 * MINUTE


def conversion_rate(
    events: DataFrame,
    ticks: Ticks = REFRESH_TICKS,
    span: timedelta = HOUR,
    tolerance: timedelta = MATCH_TOLERANCE,
) -> DataFrame:
    """Compute the conversion rate at each tick over the clicks in the trailing ``span``.

    A purchase is matched if it occurred by the tick and within ``tolerance`` of one of its user's clicks in that window.
    """
    if span < 2 * tolerance or tolerance <= timedelta(0):
        raise ValueError("The tolerance must be positive and at most half the span.")
    clicks = filter_topics(ticks.in_reach(events, span), CLICKS)
    purchases = filter_topics(ticks.in_reach(events, span + tolerance), PURCHASES)
    counts = ticks.combine(
        events,
        ticks.sums(clicks, span, clicks=count("*")),
        _count_matched_purchases(clicks, purchases, ticks, span, tolerance),
    ).select("tick", *or_zero("clicks", "matched_purchases"))
    conversion_pct = round_ratio(
        col("matched_purchases"), col("clicks"), 2, half_even=False, percent=True
    )
    return counts.withColumn("conversion_pct", conversion_pct)


def compute_click_outcomes(
    clicks: DataFrame, purchases: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Count the same user's purchases within ``tolerance`` before or after each click.

    The result is the difference between the user's running purchase counts at the end and start of the click's window.
    """
    start_marker = -1
    purchase_marker = 0
    end_marker = 1
    window_bounds = [
        struct(
            add_duration("created_at", side * tolerance).alias("at"),
            lit(side).alias("side"),
        )
        for side in (start_marker, end_marker)
    ]
    timeline = clicks.select(
        "id", "user_id", "created_at", inline(array(*window_bounds))
    ).unionByName(
        purchases.where(col("user_id").isNotNull()).select(
            "id",
            "user_id",
            "created_at",
            col("created_at").alias("at"),
            lit(purchase_marker).alias("side"),
        )
    )
    return (
        History(timeline, ["user_id"], ["at", "side", "id"])
        .running(timeline, bought=total((col("side") == purchase_marker).cast("int")))
        .where(col("side") != purchase_marker)
        .groupBy(
            col("id").alias("click_id"),
            "user_id",
            col("created_at").alias("clicked_at"),
        )
        .agg(F.sum(col("side") * col("bought")).alias("matches"))
        .withColumn("converted", col("matches") > 0)
    )


def _count_matched_purchases(
    clicks: DataFrame,
    purchases: DataFrame,
    ticks: Ticks,
    span: timedelta,
    tolerance: timedelta,
) -> DataFrame:
    """Return partial counts of matched purchases for every tick whose window includes the match.

    The clicks matching a purchase are at most ``span`` apart, so those ticks form a contiguous range determined by
    the first and last click. Clicks in the same time slot belong to the same ticks, so each user's clicks are
    pre-aggregated to a min and max timestamp per slot. Each purchase then joins to one row listing the few nearby slots.
    """
    slot_width = (
        math.gcd(to_micros(ticks.every), to_micros(span), to_micros(tolerance))
        * MICROSECOND
    )
    blocks = Ticks(4 * tolerance)
    click_slots = (
        _filter_known_users(clicks)
        .groupBy("user_id", ceil_to("created_at", slot_width).alias("slot"))
        .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
        .withColumn(
            "block",
            blocks.between(
                add_duration("first", -tolerance),
                add_duration("last", tolerance + blocks.every),
            ),
        )
        .groupBy("user_id", "block")
        .agg(collect_list(struct("first", "last")).alias("slots"))
    )
    window_start = add_duration("created_at", -tolerance)
    window_end = add_duration("created_at", tolerance)
    matching_slots = F.filter(
        "slots",
        lambda slot: (slot["first"] <= window_end) & (slot["last"] >= window_start),
    )
    binned_purchases = _filter_known_users(purchases).withColumn(
        "block", ceil_to("created_at", blocks.every)
    )
    return (
        lookup_join(binned_purchases, click_slots, ["user_id", "block"])
        .withColumn("near", matching_slots)
        .groupBy(
            ceil_to(greatest("created_at", array_min("near.first")), ticks.every).alias(
                "start"
            ),
            ceil_to(add_duration(array_max("near.last"), span), ticks.every).alias(
                "end"
            ),
        )
        .agg(count("*").alias("matched_purchases"))
        .select(
            ticks.between(col("start"), col("end")).alias("tick"), "matched_purchases"
        )
    )


def _filter_known_users(events: DataFrame) -> DataFrame:
    """Drop events with a null ``user_id``. The explode blocks predicate pushdown, which would repeat the JSON parse."""
    return events.select(
        "created_at", explode(array("user_id")).alias("user_id")
    ).dropna(subset="user_id")
