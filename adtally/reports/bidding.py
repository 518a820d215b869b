"""Bid performance reports for the ad exchanges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    min_by,
    product,
    struct,
    try_divide,
    when,
)

from adtally.functions.text import ascii_upper
from adtally.operators.median import exact_median
from adtally.operators.records import filter_without_pushdown
from adtally.operators.totals import build_metric_aggregates, sum_if, sum_columns
from adtally.schema import ORDER_KEYS
from adtally.session import materialize


def aggregate_by_provider(records: DataFrame) -> DataFrame:
    """Compute win rate, median clearing price and price-to-bid ratio per exchange and date."""
    keys = ["provider", "reqdate"]
    is_priced_win = expr("issuccessbid = 1 AND bid_price > 0 AND win_price > 0")
    # All records other than priced wins are grouped under a null price.
    by_price = materialize(
        filter_without_pushdown(records, "istakebid + issuccessbid > 0")
        .groupBy(*keys, when(is_priced_win, col("win_price")).alias("price"))
        .agg(
            *build_metric_aggregates("records", "bids", "wins", "cost"),
            *sum_columns("bid_price", "win_price"),
        )
    )
    has_price = col("price").isNotNull()
    medians = exact_median(by_price.filter(has_price), keys, "price", "records")
    price_to_bid = try_divide(
        sum_if(has_price, "win_price"), sum_if(has_price, "bid_price")
    )
    return (
        by_price.unionByName(medians, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            *sum_columns("bids", "wins"),
            try_divide(F.sum("wins"), F.sum("bids")).alias("win_rate"),
            *sum_columns("cost"),
            sum_if(has_price, "records").alias("priced_wins"),
            F.max("median").alias("median_win_price"),
            price_to_bid.alias("price_to_bid"),
        )
    )


def compute_bid_landscape(records: DataFrame, bucket_width: int = 50) -> DataFrame:
    """Compute win rate and cumulative totals by bid price bucket, per exchange and slot type."""
    price = col("bid_price")
    buckets = (
        filter_without_pushdown(records, "istakebid = 1 AND bid_price > 0")
        .groupBy(
            "provider",
            "adspacetype",
            (price - price % bucket_width).alias("price_from"),
        )
        .agg(*build_metric_aggregates("bids", "wins"))
    )
    market_window = Window.partitionBy("provider", "adspacetype")
    cumulative_window = market_window.orderBy("price_from")
    return buckets.withColumns(
        {
            "win_rate": col("wins") / col("bids"),
            "bids_up_to": F.sum("bids").over(cumulative_window),
            "wins_up_to": F.sum("wins").over(cumulative_window),
            "win_share_up_to": try_divide(
                F.sum("wins").over(cumulative_window), F.sum("wins").over(market_window)
            ),
        }
    )


def estimate_price_curve(records: DataFrame, bucket_width: int = 50) -> DataFrame:
    """Estimate win probability at each bucket's upper bound, per exchange, slot type and currency.

    Clearing prices are only observed for wins, so `seen_share`, the cumulative share of wins,
    underestimates the market price. `win_chance` is the life-table estimate, which also uses lost
    bids as right-censored observations (Zhang et al., KDD 2016).
    """
    market_keys = ["provider", "adspacetype", "cur"]
    is_win = col("issuccessbid") == 1
    price = when(is_win, col("win_price")).otherwise(col("bid_price"))
    buckets = (
        filter_without_pushdown(records, (col("istakebid") == 1) & (price > 0))
        .withColumn("cur", ascii_upper(col("cur")))
        .groupBy(*market_keys, (price - price % bucket_width).alias("price_from"))
        .agg(count_if(is_win).alias("cleared"), count_if(~is_win).alias("outbid"))
    )
    cleared = col("cleared")
    outbid = col("outbid")
    market_window = Window.partitionBy(market_keys)
    asc_window = market_window.orderBy("price_from")
    desc_window = market_window.orderBy(desc("price_from"))
    # Actuarial adjustment: a lost bid is treated as at risk for half of its bucket.
    hazard = cleared / (col("at_risk") - outbid / 2)
    return buckets.withColumn(
        "at_risk", F.sum(cleared + outbid).over(desc_window)
    ).withColumns(
        {
            "seen_share": try_divide(
                F.sum(cleared).over(asc_window), F.sum(cleared).over(market_window)
            ),
            "win_chance": 1 - product(1 - hazard).over(asc_window),
        }
    )


def compute_auction_funnel(records: DataFrame) -> DataFrame:
    """Count each order's auctions that reached the bid, win, impression and click stages."""
    stages = ("bids", "wins", "shows", "clicks")
    has_bid, has_win, has_show, has_click = (col(stage) > 0 for stage in stages)
    return (
        filter_without_pushdown(records, "sessionid != ''")
        .groupBy("sessionid")
        .agg(
            min_by(struct(*ORDER_KEYS), "record_id").alias("owner"),
            *build_metric_aggregates(*stages),
        )
        .select("owner.*", *stages)
        .groupBy(*ORDER_KEYS)
        .agg(
            count("*").alias("auctions"),
            count_if(has_bid).alias("bid_auctions"),
            count_if(has_bid & has_win).alias("won_auctions"),
            count_if(has_bid & has_win & has_show).alias("shown_auctions"),
            count_if(has_bid & has_win & has_show & has_click).alias(
                "clicked_auctions"
            ),
            count_if(has_win & ~has_show).alias("won_unshown"),
            count_if(has_click & ~has_show).alias("clicked_unshown"),
        )
    )
