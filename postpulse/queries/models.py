"""Reports based on models trained on the dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postpulse.models import automation, classify, forecast, segments, topics
from postpulse.sources.datasets import read_table

# Default training period for the forecast.
TRAIN_FROM = date(2022, 12, 29)
TRAIN_TO = date(2023, 1, 26)


def forecast_daily_demand(
    spark: SparkSession,
    dataset: str,
    train_from: date = TRAIN_FROM,
    train_to: date = TRAIN_TO,
) -> DataFrame:
    """Return forecast and actual post counts per keyword for the week after the training period."""
    facts = read_table(spark, dataset, "post_facts")
    return forecast.forecast_daily_demand(facts, train_from, train_to)


def classify_post_intent(spark: SparkSession, dataset: str) -> DataFrame:
    """Classify each post's intent using a model trained on manual labels."""
    return classify.classify_post_intent(
        read_table(spark, dataset, "post_facts"),
        read_table(spark, dataset, "post_labels"),
    )


def demand_by_intent(spark: SparkSession, dataset: str) -> DataFrame:
    """Count posts per day and keyword by intent: buying, selling, asking, promotion or news."""
    return classify.demand_by_intent(
        read_table(spark, dataset, "post_facts"),
        read_table(spark, dataset, "post_labels"),
    )


def infer_missing_instrument(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each post's keyword from the rest of its text."""
    return classify.infer_missing_instrument(read_table(spark, dataset, "post_facts"))


def author_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster repeat posters into four segments by the mix of keywords they mention."""
    return segments.author_segments(read_table(spark, dataset, "post_facts"))


def discussion_topics(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract topics from each keyword's posts and return each topic's daily share."""
    return topics.discussion_topics(read_table(spark, dataset, "post_facts"))


def detect_automated_accounts(spark: SparkSession, dataset: str) -> DataFrame:
    """Score accounts for automated posting."""
    return automation.detect_automated_accounts(read_table(spark, dataset, "raw_posts"))


def demand_without_automation(spark: SparkSession, dataset: str) -> DataFrame:
    """Compare daily demand with and without suspected automated accounts."""
    return automation.demand_without_automation(read_table(spark, dataset, "raw_posts"))
