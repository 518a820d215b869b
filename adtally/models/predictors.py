"""Linear models for bidding: click probability, win probability and clearing price.

Feature hashing keeps the model size independent of the data volume and handles empty or unseen
values without special cases. Examples with identical features are aggregated into weighted rows
before fitting, so training only iterates over distinct examples.
"""

import logging
import math
from abc import ABC, abstractmethod

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    rint,
    try_divide,
    when,
    zeroifnull,
)

from adtally.functions.text import as_number, ascii_upper
from adtally.functions.times import hour_of_day
from adtally.operators.joins import lookup_join
from adtally.operators.records import filter_without_pushdown
from adtally.session import cached, materialize
from adtally.stores.plain import write_table

logger = logging.getLogger(__name__)

_FEATURE_PREFIX = "feature_"
_SCORE_BINS = 10_000
_PROBABILITY_EPSILON = 1e-6


class Predictor(ABC):
    """Base class for models that train on records before a cutoff time and score the rest.

    Attributes:
        feature_space: number of hashed features, and therefore of model coefficients.
        shrinkage: L2 penalty in units of examples, so rare values are regularised most.
    """

    feature_space = 1 << 13
    shrinkage = 1.0

    @abstractmethod
    def examples(self, records: DataFrame) -> DataFrame:
        """Build timestamped examples with a `label` and features, for training or scoring."""

    @abstractmethod
    def score(self, examples: DataFrame, model_path: str) -> DataFrame:
        """Score examples with a saved model."""

    @abstractmethod
    def quality(self, scores: DataFrame, training: DataFrame) -> DataFrame:
        """Return one row of evaluation metrics for the scores and for a constant baseline."""

    @abstractmethod
    def _estimator(self) -> Estimator:
        """Create the estimator, without the parameters that all models share."""

    @abstractmethod
    def _condensed(self, examples: DataFrame) -> DataFrame:
        """Aggregate examples into rows of features, `label` and `weight` that give the same fit."""

    def train(self, examples: DataFrame, model_path: str) -> None:
        """Fit the model and save it to `model_path`, which must not exist yet."""
        # Two low-weight, featureless examples keep the fit defined when all labels are identical.
        prior = examples.sparkSession.range(2, numPartitions=1).select(
            col("id").cast("double").alias("label"), lit(0.001).alias("weight")
        )
        weighted = self._condensed(examples).unionByName(
            prior, allowMissingColumns=True
        )
        instances = materialize(
            self._hashed(weighted).select("label", "weight", "features")
        )
        estimator = self._estimator().setParams(
            weightCol="weight",
            regParam=self.shrinkage / instances.agg(F.sum("weight")).first()[0],
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        estimator.fit(instances).save(model_path)

    def backtest(self, records: DataFrame, cutoff: int, path: str) -> DataFrame:
        """Train on examples before `cutoff` (epoch seconds) and return scores for the rest.

        Writes the `model`, `scores` and `quality` outputs under `path`.
        """
        with cached(self.examples(records)) as examples:
            training = examples.filter(col("epoch") < cutoff)
            self.train(training, f"{path}/model")
            scores = self.score(
                examples.filter(col("epoch") >= cutoff), f"{path}/model"
            )
            scores = write_table(scores, f"{path}/scores")
            metrics = write_table(self.quality(scores, training), f"{path}/quality")
        logger.info("%s: %s", type(self).__name__, metrics.first())
        return scores

    def _hashed(self, examples: DataFrame) -> DataFrame:
        hasher = FeatureHasher(
            numFeatures=self.feature_space,
            inputCols=_feature_names(examples),
            outputCol="features",
        )
        return hasher.transform(examples)


class ProbabilityModel(Predictor):
    """Logistic regression model for a binary `outcome`."""

    outcome: str

    def score(self, examples: DataFrame, model_path: str) -> DataFrame:
        scored = LogisticRegressionModel.load(model_path).transform(
            self._hashed(examples)
        )
        probability = _clamp(
            vector_to_array("probability")[1],
            _PROBABILITY_EPSILON,
            1 - _PROBABILITY_EPSILON,
        )
        outcome = col("label").cast("int").alias(self.outcome)
        return scored.select("record_id", outcome, probability.alias("probability"))

    def quality(self, scores: DataFrame, training: DataFrame) -> DataFrame:
        """Compute ROC AUC from a histogram of the scores, plus model and baseline log loss."""
        base_rate = training.agg(
            (count_if(col("label") == 1) + 1) / (count("*") + 2)
        ).first()[0]
        is_positive = col(self.outcome) == 1
        probability = col("probability")
        positives = col("hits")
        negatives = col("misses")
        row_count = F.sum(positives + negatives)
        cumulative_window = Window.partitionBy(col("bin").isNull()).orderBy("bin")
        auc = try_divide(
            F.sum(positives * col("beaten")), F.sum(positives) * F.sum(negatives)
        )
        baseline_loss = -positives * math.log(base_rate) - negatives * math.log(
            1 - base_rate
        )
        return (
            scores.groupBy(floor(probability * _SCORE_BINS).alias("bin"))
            .agg(
                count_if(is_positive).cast("double").alias("hits"),
                count_if(~is_positive).cast("double").alias("misses"),
                F.sum(probability).alias("expected"),
                F.sum(
                    -ln(when(is_positive, probability).otherwise(1 - probability))
                ).alias("loss"),
            )
            .withColumn(
                "beaten", F.sum(negatives).over(cumulative_window) - negatives / 2
            )
            .agg(
                zeroifnull(row_count).cast("bigint").alias("scored"),
                auc.alias("auc"),
                (F.sum(positives) / row_count).alias("observed_share"),
                (F.sum("expected") / row_count).alias("mean_probability"),
                (F.sum("loss") / row_count).alias("log_loss"),
                (F.sum(baseline_loss) / row_count).alias("constant_log_loss"),
            )
        )

    def _estimator(self) -> Estimator:
        return LogisticRegression(family="binomial")

    def _condensed(self, examples: DataFrame) -> DataFrame:
        grouped = examples.groupBy("label", *_feature_names(examples))
        return grouped.agg(count("*").alias("weight"))


class ClickModel(ProbabilityModel):
    """Predicts the probability that an impression's auction receives a click."""

    outcome = "clicked"
    feature_space = 1 << 16
    shrinkage = 5.0

    def examples(self, records: DataFrame) -> DataFrame:
        features = [
            *("advertisersid", "adcreativeid", "adspacetype", "apptype", "appid"),
            *("client", "devicetype", "networkmannerid"),
            _as_categorical(hour_of_day(col("epoch"))),
        ]
        impressions = filter_without_pushdown(
            records, "isshow = 1 AND sessionid != '' AND epoch IS NOT NULL"
        )
        clicks = records.filter("isclick = 1").select(
            "sessionid", lit(1.0).alias("label")
        )
        impression_features = _select_features(impressions, features, "sessionid")
        labelled = lookup_join(
            impression_features, materialize(clicks.distinct()), ["sessionid"]
        )
        return labelled.drop("sessionid").fillna(0, ["label"])


class WinModel(ProbabilityModel):
    """Predicts the probability that a bid wins, given its price."""

    outcome = "won"

    def examples(self, records: DataFrame) -> DataFrame:
        bids = filter_without_pushdown(
            records, "istakebid = 1 AND bid_price > 0 AND epoch IS NOT NULL"
        )
        features = [*_market_features(), _log_price(col("bid_price"))]
        return _select_features(
            bids, features, col("issuccessbid").cast("double").alias("label")
        )


class PriceModel(Predictor):
    """Predicts an auction's clearing price. Fitting the log price targets the median."""

    def examples(self, records: DataFrame) -> DataFrame:
        wins = filter_without_pushdown(
            records, "issuccessbid = 1 AND win_price > 0 AND epoch IS NOT NULL"
        )
        return _select_features(
            wins, _market_features(), "win_price", ln("win_price").alias("label")
        )

    def score(self, examples: DataFrame, model_path: str) -> DataFrame:
        scored = LinearRegressionModel.load(model_path).transform(
            self._hashed(examples)
        )
        price = exp(_clamp(col("prediction"), -700, 700))
        return scored.select("record_id", "win_price", price.alias("predicted_price"))

    def quality(self, scores: DataFrame, training: DataFrame) -> DataFrame:
        """Compute the mean absolute error of the model and of a training-median baseline."""
        price = col("win_price")
        median = training.agg(percentile_approx(price, 0.5)).first()[0]
        return scores.agg(
            count("*").alias("scored"),
            avg(F.abs(price - col("predicted_price"))).alias("mean_error"),
            avg(F.abs(price - lit(median))).alias("constant_mean_error"),
        )

    def _estimator(self) -> Estimator:
        return LinearRegression(solver="l-bfgs")

    def _condensed(self, examples: DataFrame) -> DataFrame:
        return examples.groupBy(_feature_names(examples)).agg(
            avg("label").alias("label"), count("*").alias("weight")
        )


def _market_features() -> list[Column | str]:
    """Return the pre-bid auction features. Strings are categorical and numbers are continuous."""
    provider_price = _log_price(as_number(col("adppprice")))
    return [
        "adspacetype",
        "apptype",
        _as_categorical(col("provider")),
        _as_categorical(hour_of_day(col("epoch"))),
        ascii_upper(col("cur")),
        provider_price,
        _as_categorical(provider_price.isNull()),
    ]


def _as_categorical(value: Column) -> Column:
    return value.cast("string")


def _log_price(price: Column) -> Column:
    """Return the log price in steps of 1%, clamped so that an outlier cannot distort the fit."""
    return when(price > 0, rint(_clamp(ln(price), -5, 15) * 100) / 100)


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def _select_features(
    records: DataFrame, features: list[Column | str], *extra_cols: Column | str
) -> DataFrame:
    columns = (
        col(feature) if isinstance(feature, str) else feature for feature in features
    )
    feature_cols = (
        column.alias(f"{_FEATURE_PREFIX}{i}") for i, column in enumerate(columns)
    )
    return records.select("record_id", "epoch", *extra_cols, *feature_cols)


def _feature_names(examples: DataFrame) -> list[str]:
    return [name for name in examples.columns if name.startswith(_FEATURE_PREFIX)]
