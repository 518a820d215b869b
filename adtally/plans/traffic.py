"""Delivery, bidding and click reports over the archive."""

from pyspark.sql import DataFrame, SparkSession

from adtally.reports import bidding, clicks, delivery, estimates
from adtally.sources.tables import archive


def region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery and spend by district, city and province."""
    return delivery.aggregate_by_region(archive(spark, data_dir))


def app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery and spend by publisher app."""
    return delivery.aggregate_by_app(archive(spark, data_dir))


def terminal_cube_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a delivery and spend cube over carrier, network, OS and device type."""
    return delivery.aggregate_by_terminal(archive(spark, data_dir))


def geo_grid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and clicks per quarter-degree cell, with a neighbour-smoothed click rate."""
    return delivery.aggregate_by_grid_cell(archive(spark, data_dir))


def provider_bid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exchanges by daily win rate and clearing price."""
    return bidding.aggregate_by_provider(archive(spark, data_dir))


def bid_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate by bid price for each exchange and slot type."""
    return bidding.compute_bid_landscape(archive(spark, data_dir))


def market_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the win probability at each price from both won and lost bids."""
    return bidding.estimate_price_curve(archive(spark, data_dir))


def auction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's auction funnel from bid to click."""
    return bidding.compute_auction_funnel(archive(spark, data_dir))


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the last impression for its ad and device within 24 hours, if any."""
    return clicks.attribute_last_touch(archive(spark, data_dir))


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of clicks from a single IP address."""
    return clicks.detect_click_bursts(archive(spark, data_dir))


def approx_win_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clearing price quantiles per exchange and slot type."""
    return estimates.estimate_price_quantiles(archive(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses, devices and apps that account for about 0.5% or more of traffic."""
    return estimates.find_heavy_hitters(archive(spark, data_dir))
