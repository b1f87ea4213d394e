"""Forecast daily demand from each keyword's weekly seasonality and recent level."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
)

from postpulse.operators.mentions import create_keywords_df, tag_keywords, with_date
from postpulse.settings import DEFAULTS, Settings

RECENT_DAYS = 14


def forecast_daily_demand(
    facts: DataFrame,
    train_from: date,
    train_to: date,
    horizon_days: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast the days after ``train_to``, alongside actual totals and a training-mean baseline.

    The forecast is the median for the same weekday, scaled by the ratio of the last two training
    weeks to their weekday medians. Medians make it robust to spikes, outages and duplicate loads.
    """
    forecast_end = train_to + timedelta(days=horizon_days)
    day, total = col("date"), col("total")
    mentions = tag_keywords(with_date(facts, settings), settings.keywords)
    date_spine = create_keywords_df(facts.sparkSession, settings.keywords).select(
        explode(sequence(lit(train_from), lit(forecast_end))).alias("date"),
        "keyword",
        lit(0),
    )
    daily_totals = (
        mentions.filter(day.between(train_from, forecast_end))
        .select("date", "keyword", lit(1).alias("total"))
        .union(date_spine)
        .groupBy("date", "keyword")
        .agg(F.sum("total").alias("total"))
    )

    train_total = when(day <= train_to, total)
    recent_total = when(day > train_to - timedelta(days=RECENT_DAYS), train_total)
    keyword_window = Window.partitionBy("keyword")
    weekday_window = Window.partitionBy("keyword", weekday(day))
    weekday_median = coalesce(median(train_total).over(weekday_window), col("baseline"))
    level_factor = coalesce(
        median(try_divide(recent_total, col("usual"))).over(keyword_window), lit(1)
    )
    return (
        daily_totals.withColumn("baseline", avg(train_total).over(keyword_window))
        .withColumn("usual", weekday_median)
        .withColumn("forecast", col("usual") * level_factor)
        .filter(day > train_to)
        .select("date", "keyword", total.alias("actual"), "baseline", "forecast")
    )
