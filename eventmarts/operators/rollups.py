"""Rollups of the event fact.

Every rollup is a hash aggregate of conditional counts, so Spark combines
partial counts in each task and shuffles only one row per group and task.
Empty groups are absent, not zero-filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions import format_event_time, instant_micros


def _confirmed() -> Column:
    return F.col("record_status") == config.CONFIRMED_STATUS


def _preliminary() -> Column:
    return F.col("record_status") == config.PRELIMINARY_STATUS


def _measures() -> list[Column]:
    """Confirmed, preliminary and significant (confirmed, rating value 2 or more) counts."""
    return [
        F.count_if(_confirmed()).alias("confirmed_tornadoes"),
        F.count_if(_preliminary()).alias("preliminary_tornado_reports"),
        F.count_if(_confirmed() & (F.col("rating_value") >= config.SIGNIFICANT_RATING_VALUE))
        .alias("significant_tornadoes"),
    ]


def cohort_names(cohorts=config.COHORTS) -> Column:
    """The names of the cohorts an event belongs to."""
    return F.array_compact(F.array(*[F.when(F.col(flag), F.lit(name)) for name, flag, _ in cohorts]))


def fan_out_cohorts(fact: DataFrame, cohorts=config.COHORTS) -> DataFrame:
    """One row per event and cohort it belongs to (cohorts overlap).

    One scan and an explode of the true flags, instead of one scan per cohort.
    """
    return fact.select(
        "event_key", F.explode(cohort_names(cohorts)).alias("region"), "occurred_at", "rating_value", "record_status",
    )


def annual_counts(fact: DataFrame, flag: str = "is_alabama") -> DataFrame:
    """The three measures per local year of the cohort's events, by year."""
    return (
        fact.where(F.col(flag))
        .groupBy(F.year("occurred_at").alias("year"))
        .agg(*_measures())
        .orderBy(F.asc_nulls_last("year"))
    )


def state_annual_counts(fact: DataFrame) -> DataFrame:
    """The three measures per state and local year over every in-scope state, by state and year.

    Rows with a NULL state or time form their own groups; empty groups are absent.
    """
    return (
        fact.groupBy("state", F.year("occurred_at").alias("year"))
        .agg(*_measures())
        .orderBy(F.asc_nulls_last("state"), F.asc_nulls_last("year"))
    )


def county_impact(fact: DataFrame, flag: str = "is_alabama") -> DataFrame:
    """The three measures, confirmed injuries and peak rating per state and county.

    The peak rating is the code of the confirmed row with the greatest rating
    value; between equal values the greater code wins ('F3' over 'EF3').
    It is NULL when no confirmed row has a value.
    """
    peak = F.max(F.when(_confirmed() & F.col("rating_value").isNotNull(),
                        F.struct("rating_value", "rating_code")))
    return (
        fact.where(F.col(flag))
        .groupBy("state", "county")
        .agg(
            *_measures(),
            F.sum(F.when(_confirmed(), F.col("injuries"))).cast("long").alias("injuries"),
            peak.getField("rating_code").alias("max_rating"),
        )
        .orderBy(F.desc("confirmed_tornadoes"), F.asc("state"), F.asc_nulls_last("county"))
    )


def monthly_seasonality(fact: DataFrame, cohorts=config.COHORTS) -> DataFrame:
    """The three measures per cohort and calendar month, across all years."""
    names = F.array(*[F.lit(m) for m in config.MONTH_ABBREVIATIONS])
    return (
        fan_out_cohorts(fact, cohorts)
        .withColumn("month_number", F.month("occurred_at"))
        .groupBy("region", "month_number", F.try_element_at(names, F.col("month_number")).alias("month"))
        .agg(*_measures())
        .orderBy(F.asc("region"), F.asc_nulls_last("month_number"))
    )


def event_year_index(fact: DataFrame) -> DataFrame:
    """Events per local year over all states and both statuses, newest year first."""
    return (
        fact.groupBy(F.year("occurred_at").alias("year"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc_nulls_last("year"))
    )


def event_coverage(fact: DataFrame) -> DataFrame:
    """Through when confirmed data runs, and the span and count of preliminary rows.

    One pass: each pick is the least struct of (signed instant, event_key,
    text), so the newest or oldest instant wins and ties go to the smallest
    event key. Times are shown as local text with their offset.
    """
    micros = instant_micros("occurred_at_utc")
    text = format_event_time("occurred_at", "occurred_at_utc_offset")
    timed = F.col("occurred_at_utc").isNotNull()

    def pick(condition: Column, newest: bool) -> Column:
        order = -micros if newest else micros
        return F.min(F.when(condition & timed, F.struct(order.alias("o"), F.col("event_key"), text.alias("t"))))

    return fact.agg(
        pick(_confirmed(), True).getField("t").alias("confirmed_through"),
        pick(_preliminary(), False).getField("t").alias("preliminary_from"),
        pick(_preliminary(), True).getField("t").alias("preliminary_through"),
        F.count_if(_preliminary()).alias("preliminary_count"),
    )
