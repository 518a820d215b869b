"""Plans that fit models on the archive."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from adtally.models.attribution import removal_effects
from adtally.models.forecast import weekly_forecast
from adtally.models.fraud import fraud_scores, evaluate_thresholds
from adtally.models.households import assign_households
from adtally.models.lookalike import lookalike_scores
from adtally.models.predictors import ClickModel, PriceModel, WinModel
from adtally.models.segments import segment_users
from adtally.session import make_work_path
from adtally.sources.tables import archive, read_table

# Train/test split in epoch seconds: models train on earlier records and are evaluated on the rest.
CUTOFF = int(datetime(2024, 3, 25, tzinfo=timezone.utc).timestamp())


def device_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to a household based on shared IP addresses."""
    return assign_households(archive(spark, data_dir))


def lookalike_audience(
    spark: SparkSession, data_dir: str, advertiser: str = "17"
) -> DataFrame:
    """Score each device's similarity, by shared apps, to those that clicked an advertiser's ads."""
    return lookalike_scores(archive(spark, data_dir), advertiser)


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute clicks across the app categories that led up to them."""
    return removal_effects(archive(spark, data_dir))


def click_probability_model(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Predict the click probability of each impression at or after `cutoff`."""
    return ClickModel().backtest(
        archive(spark, data_dir), cutoff, make_work_path(spark, "clicks")
    )


def win_probability_model(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Predict the win probability of each bid at or after `cutoff`."""
    return WinModel().backtest(
        archive(spark, data_dir), cutoff, make_work_path(spark, "wins")
    )


def win_price_model(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Predict the clearing price of each winning bid at or after `cutoff`."""
    return PriceModel().backtest(
        archive(spark, data_dir), cutoff, make_work_path(spark, "prices")
    )


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to one of six targeting segments."""
    return segment_users(archive(spark, data_dir), make_work_path(spark, "segments"))


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Return forecast and actual impressions per provider for the week starting at `cutoff`."""
    return weekly_forecast(archive(spark, data_dir), cutoff)


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fraud score for each device, IP address and app with clicks."""
    return fraud_scores(archive(spark, data_dir))


def click_fraud_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each fraud score threshold against external click reviews."""
    return evaluate_thresholds(
        archive(spark, data_dir), read_table(spark, data_dir, "click_reviews")
    )
