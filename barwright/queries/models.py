"""Machine learning and similarity search queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from barwright.models import direction, volatility, vote_weights
from barwright.operators import correlation
from barwright.plans import reports
from barwright.queries.dataset import ONE_WEEK_AGO, NOW, load, get_table_path
from barwright.queries.prices import daily_returns
from barwright.workspace import new_scratch_path


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with a return correlation of at least 0.85 over the last 90 days."""
    yesterday = NOW.date() - timedelta(days=1)
    returns = daily_returns(spark, data_dir)
    vectors = correlation.build_return_vectors(
        returns, through=yesterday, days=90, min_days=45
    )
    return correlation.find_correlated_pairs(vectors)


def learn_vote_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each indicator vote as a predictor of the next bar's return."""
    return vote_weights.fit_vote_weights(load(spark, data_dir, "stored_bars"))


def predict_next_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close for the last week's bars.

    The model is trained on earlier bars.
    """
    bars = load(spark, data_dir, "stored_bars")
    model_path = new_scratch_path(spark, "direction-model")
    return direction.predict_direction(bars, ONE_WEEK_AGO, model_path).scored


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volatility 20 bars ahead for the last week's bars, training on earlier bars."""
    return volatility.forecast_volatility(
        load(spark, data_dir, "stored_bars"), ONE_WEEK_AGO
    ).scored


def detect_bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cleaned bars whose price or volume is an outlier for their ticker."""
    return reports.bad_ticks(spark, get_table_path(data_dir, "stored_bars"))


def screen_second_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier bars in the unvalidated secondary feed, using only that feed's data."""
    return reports.bad_ticks(spark, get_table_path(data_dir, "unscreened_bars"))
