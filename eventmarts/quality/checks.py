"""Declared data-quality checks.

Each check returns the rows that violate it; an empty result passes. Rules
are written as "is a violation", so a predicate that evaluates to NULL (a
missing coordinate, a NULL state) is not a violation. Checks over one table
evaluate all their rules in a single scan and explode the broken ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmarts import config
from eventmarts.functions import instant_micros
from eventmarts.schemas import FACT_SCHEMA

MEASURES = ("confirmed_tornadoes", "preliminary_tornado_reports", "significant_tornadoes")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose predicate is true."""
    return F.array_compact(F.array(*[F.when(predicate, F.lit(name)) for name, predicate in rules]))


def check_not_null(relations: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """(relation, column_name, event_id) for every NULL in a declared not-null column."""
    frames = []
    for relation, (df, columns) in relations.items():
        broken = _broken_rules(null_rules(columns))
        frames.append(df.select(
            F.lit(relation).alias("relation"), F.explode(broken).alias("column_name"), "event_id",
        ))
    return union_all(frames)


def check_unique(relations: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """(relation, column_name, value, row_count) for each non-NULL value seen more than once.

    The values of all relations are counted in one aggregation, and each relation is read once.
    """
    columns: dict[str, list[str]] = {}
    for relation, column, _ in relations:
        columns.setdefault(relation, []).append(column)
    frames = []
    for relation, df in {relation: df for relation, _, df in relations}.items():
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                           for c in columns[relation]])
        frames.append(df.select(F.lit(relation).alias("relation"), F.inline(values)))
    return (
        union_all(frames).where(F.col("value").isNotNull()).groupBy("relation", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    )


def check_accepted_values(relations: list[tuple[str, str, DataFrame, tuple[str, ...]]]) -> DataFrame:
    """(relation, column_name, value, row_count) for each value outside its declared list."""
    frames = [
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "value", "row_count")
        for relation, column, df, values in relations
    ]
    return union_all(frames)


def check_non_negative(relations: list[tuple[str, DataFrame, Column, tuple[str, ...]]]) -> DataFrame:
    """(relation, column_name, key_text, value) for each negative measure."""
    frames = []
    for relation, df, key, columns in relations:
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("long").alias("v")) for c in columns])
        frames.append(
            df.select(key.alias("key_text"), F.explode(pairs).alias("p"))
            .where(F.col("p.v") < 0)
            .select(F.lit(relation).alias("relation"), F.col("p.c").alias("column_name"), "key_text",
                    F.col("p.v").alias("value"))
        )
    return union_all(frames)


def check_grain(df: DataFrame, keys: tuple[str, ...] = ("state", "county")) -> DataFrame:
    """Key combinations occurring more than once, NULL keys grouping together."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def violations(rules: list[tuple[str, Column]]) -> Column:
    """How many of the rules a row breaks, summed over all rows."""
    return F.coalesce(F.sum(F.size(_broken_rules(rules))), F.lit(0)).cast("long")


def null_rules(columns: tuple[str, ...]) -> list[tuple[str, Column]]:
    return [(c, F.col(c).isNull()) for c in columns]


def negative_rules(columns: tuple[str, ...]) -> list[tuple[str, Column]]:
    return [(c, F.col(c) < 0) for c in columns]


def domain_rules(states: tuple[str, ...] = config.SCOPE_STATES) -> list[tuple[str, Column]]:
    """What makes a fact row impossible."""
    def outside(column: str, limit: float) -> Column:
        return ~F.col(column).between(-limit, limit)

    return [
        ("state", ~F.col("state").isin(*states)),
        ("offset_missing", F.col("occurred_at_utc_offset").isNull()),
        ("offset_format", ~F.col("occurred_at_utc_offset").rlike(r"\A[+-][0-9]{2}:[0-9]{2}\z")),
        ("latitude", outside("begin_latitude", 90) | outside("end_latitude", 90)),
        ("longitude", outside("begin_longitude", 180) | outside("end_longitude", 180)),
        ("half_pair", (F.col("begin_latitude").isNull() != F.col("begin_longitude").isNull())
         | (F.col("end_latitude").isNull() != F.col("end_longitude").isNull())),
        ("status_system",
         ((F.col("record_status") == config.CONFIRMED_STATUS) & (F.col("source_system") != config.CONFIRMED_SYSTEM))
         | ((F.col("record_status") == config.PRELIMINARY_STATUS)
            & (F.col("source_system") != config.PRELIMINARY_SYSTEM))),
        ("surveyed", F.col("is_surveyed_track")),
    ]


def check_event_domains(fact: DataFrame, states: tuple[str, ...] = config.SCOPE_STATES) -> DataFrame:
    """(event_key, rule) for each fact row and domain rule it breaks."""
    return fact.select("event_key", F.explode(_broken_rules(domain_rules(states))).alias("rule"))


def check_intensity_definitions(dimension: DataFrame, keys: tuple[str, ...] = ("rating_code",)) -> DataFrame:
    """The keys and the rule for each rating definition with an impossible value or wind range."""
    rules = [
        ("rating_value", F.col("scale_system").isin("F", "EF") & ~F.col("rating_value").between(0, 5)),
        ("unknown_value", (F.col("scale_system") == config.UNKNOWN_RATING) & F.col("rating_value").isNotNull()),
        ("negative_wind", F.col("wind_estimate_low_mph") < 0),
        ("wind_order", F.col("wind_estimate_high_mph") < F.col("wind_estimate_low_mph")),
    ]
    return dimension.select(*keys, F.explode(_broken_rules(rules)).alias("rule"))


def check_dimension_complete(spark: SparkSession, dimension: DataFrame,
                             expected: tuple[str, ...] = config.RATING_CODES + (config.UNKNOWN_RATING,)) -> DataFrame:
    """Expected rating codes missing from the dimension."""
    wanted = spark.createDataFrame([(c,) for c in expected], "rating_code string")
    return wanted.join(dimension.select("rating_code"), "rating_code", "left_anti")


def check_range(df: DataFrame, column: str, low: int, high: int, keys: tuple[str, ...]) -> DataFrame:
    """Rows whose column lies outside [low, high]; NULL is not a violation."""
    return df.where(~F.col(column).between(low, high)).select(*keys)


def check_month_range(seasonality: DataFrame) -> DataFrame:
    return check_range(seasonality, "month_number", 1, 12, ("region", "month_number"))


def check_cutoff(fact: DataFrame) -> DataFrame:
    """Preliminary rows at or before the newest confirmed instant, with that cutoff."""
    cutoff = (
        fact.where(F.col("record_status") == config.CONFIRMED_STATUS)
        .agg(F.max("occurred_at_utc")).scalar()
    )
    return (
        fact.where((F.col("record_status") == config.PRELIMINARY_STATUS) & (F.col("occurred_at_utc") <= cutoff))
        .select("event_key", "occurred_at_utc", cutoff.alias("cutoff"))
    )


PRELIMINARY_UNSET_FIELDS = (
    "rating_code", "scale_system", "rating_value", "wind_estimate_low_mph", "wind_estimate_high_mph",
    "path_length_miles", "path_width_yards", "end_latitude", "end_longitude", "injuries", "fatalities",
    "property_damage_usd", "crop_damage_usd",
)


def set_field_rules(fields: tuple[str, ...] = PRELIMINARY_UNSET_FIELDS) -> list[tuple[str, Column]]:
    """One rule: a preliminary row has a value in any of these fields."""
    known = reduce(lambda x, y: x | y, [F.col(c).isNotNull() for c in fields])
    return [("set_fields", (F.col("record_status") == config.PRELIMINARY_STATUS) & known)]


def check_fields_unset(fact: DataFrame, fields: tuple[str, ...] = PRELIMINARY_UNSET_FIELDS) -> DataFrame:
    """Preliminary rows carrying survey, casualty or damage fields, with the fields set."""
    set_fields = _broken_rules([(c, F.col(c).isNotNull()) for c in fields])
    return (
        fact.where(F.col("record_status") == config.PRELIMINARY_STATUS)
        .select("event_key", set_fields.alias("set_fields"))
        .where(F.size("set_fields") > 0)
    )


def reconcile_counts(annual: DataFrame, fact: DataFrame) -> DataFrame:
    """Years where the annual rollup and a recomputation from the fact disagree.

    Years match null-safely; a year on one side only has NULLs on the other.
    """
    a = annual.select(F.col("year").alias("a_year"), F.lit(True).alias("a_present"),
                      *[F.col(m).alias(f"rollup_{m}") for m in MEASURES])
    status, significant = F.col("record_status"), F.col("rating_value") >= config.SIGNIFICANT_RATING_VALUE
    counted = {
        "confirmed_tornadoes": status == config.CONFIRMED_STATUS,
        "preliminary_tornado_reports": status == config.PRELIMINARY_STATUS,
        "significant_tornadoes": (status == config.CONFIRMED_STATUS) & significant,
    }  # written out here, so that a fault in the rollup cannot hide itself
    b = fact.where(F.array_contains(F.lit(list(config.ALABAMA_STATES)), F.col("state"))).groupBy(
        F.year("occurred_at").alias("b_year")).agg(
        F.lit(True).alias("b_present"),
        *[F.sum(F.when(counted[m], 1).otherwise(0)).cast("long").alias(f"fact_{m}") for m in MEASURES])
    joined = a.join(b, a["a_year"].eqNullSafe(b["b_year"]), "full")
    differs = reduce(
        lambda x, y: x | y,
        [~F.col(f"rollup_{m}").eqNullSafe(F.col(f"fact_{m}")) for m in MEASURES],
    )
    one_side = F.col("a_present").isNull() | F.col("b_present").isNull()
    short = {"confirmed_tornadoes": "confirmed", "preliminary_tornado_reports": "preliminary",
             "significant_tornadoes": "significant"}
    return joined.where(differs | one_side).select(
        F.coalesce("a_year", "b_year").alias("year"),
        *[F.col(f"rollup_{m}").alias(f"rollup_{short[m]}") for m in MEASURES],
        *[F.col(f"fact_{m}").alias(f"fact_{short[m]}") for m in MEASURES],
    )


def check_freshness(raw_preliminary: DataFrame, as_of: str = config.FRESHNESS_AS_OF,
                    warn_seconds: int = config.FRESHNESS_WARN_SECONDS,
                    error_seconds: int = config.FRESHNESS_ERROR_SECONDS) -> DataFrame:
    """One row grading the age of the newest load: pass, warn or error.

    The age is measured against the `as_of` parameter, never the clock.
    With no rows the grade is error.
    """
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    newest = raw_preliminary.agg(F.max("fetched_at").alias("max_fetched_at"))
    age = F.floor((instant_micros(as_of_col) - instant_micros("max_fetched_at")) / 1_000_000).cast("long")
    return newest.select(
        "max_fetched_at",
        age.alias("age_seconds"),
        F.when(F.col("max_fetched_at").isNull() | (age > error_seconds), F.lit("error"))
        .when(age > warn_seconds, F.lit("warn")).otherwise(F.lit("pass")).alias("status"),
    )


def enforce_contract(spark: SparkSession, schema: T.StructType,
                     contract: T.StructType = FACT_SCHEMA) -> DataFrame:
    """(column_name, expected_type, actual_type) for every column that differs.

    Names compare exactly; nullability is not compared. Nothing is added or
    cast to make a schema pass.
    """
    expected = {f.name: f.dataType.simpleString() for f in contract.fields}
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    names = list(expected) + [n for n in actual if n not in expected]
    rows = [(n, expected.get(n), actual.get(n)) for n in names if expected.get(n) != actual.get(n)]
    return spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string")


def payload_rules(event_id: str = "eventId", event_key: str = "eventKey", status: str = "recordStatus",
                  system: str = "sourceSystem", surveyed: str = "isSurveyedTrack") -> list[tuple[str, Column]]:
    """What breaks the source semantics, on published records or, by other names, on the fact."""
    good_pairs = [
        (config.CONFIRMED_STATUS, config.CONFIRMED_SYSTEM),
        (config.PRELIMINARY_STATUS, config.PRELIMINARY_SYSTEM),
    ]
    valid_pair = reduce(
        lambda x, y: x | y,
        [(F.col(status) == good) & (F.col(system) == its_system) for good, its_system in good_pairs],
    )
    return [
        ("empty_id", F.coalesce(F.col(event_id), F.lit("")).eqNullSafe("")
         | F.coalesce(F.col(event_key), F.lit("")).eqNullSafe("")),
        ("status_system", ~F.coalesce(valid_pair, F.lit(False))),
        ("surveyed_track", ~F.col(surveyed).eqNullSafe(False)),
    ]


def check_payloads(payloads: DataFrame) -> DataFrame:
    """(event_key, rule) for published records that break the source semantics."""
    return payloads.select(
        F.col("eventKey").alias("event_key"), F.explode(_broken_rules(payload_rules())).alias("rule"))
