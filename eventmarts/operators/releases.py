"""What changed between two releases of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(columns: list[str]) -> Column:
    """A hash of several columns that tells NULL from every value, whichever column holds it."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def release_changes(earlier: DataFrame, later: DataFrame, key: str = "event_key") -> DataFrame:
    """(key, change, changed_columns) for each key whose rows differ between two releases.

    A key's rows are compared as a set: their order and repeats do not matter,
    and NULL equals NULL. `change` is 'added', 'withdrawn' or 'revised'; for
    revised keys `changed_columns` lists the columns whose sets of values differ,
    in the order of `earlier`. Rows are first reduced to one hash each. Only rows
    of revised keys are compared column by column.
    """
    columns = earlier.columns
    both = earlier.withColumn("_later", F.lit(False)).unionByName(later.withColumn("_later", F.lit(True)))

    def sides(df: DataFrame, *by: str) -> DataFrame:
        """Whether each group occurs in the earlier and in the later release."""
        return df.groupBy(*by).agg(F.bool_or(~F.col("_later")).alias("_old"), F.bool_or("_later").alias("_new"))

    rows = sides(both.select(key, content_hash(columns).alias("_row"), "_later"), key, "_row")
    changes = rows.groupBy(key).agg(
        F.bool_or("_old").alias("_had"), F.bool_or("_new").alias("_has"), F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"),
    ).where("_differs").select(key, F.when(~F.col("_had"), "added").when(~F.col("_has"), "withdrawn").otherwise("revised").alias("change"))

    revised = changes.where("change = 'revised'").select(F.col(key).alias("_key"))
    values = F.explode(F.array(*[
        F.struct(F.lit(i).alias("place"), content_hash([c]).alias("value")) for i, c in enumerate(columns)]))
    cells = both.join(revised, F.col(key).eqNullSafe(F.col("_key")), "left_semi").select(key, values.alias("_cell"), "_later")
    places = sides(cells.select(key, "_cell.place", "_cell.value", "_later"), key, "place", "value").where("_old <> _new")
    named = places.groupBy(F.col(key).alias("_key")).agg(F.sort_array(F.collect_set("place")).alias("_places"))
    names = F.array(*[F.lit(c) for c in columns])
    return changes.join(named, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key, "change", F.transform(F.coalesce("_places", F.array().cast("array<int>")), lambda i: names[i]).alias("changed_columns"))
