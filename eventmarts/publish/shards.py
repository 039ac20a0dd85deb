"""Year shards and the coverage index.

A shard is a compact JSON document of one local year's events. Sizes are
summed from the records before anything is gathered, and a year over the byte
budget becomes several documents, so the budget also bounds the memory of the
task that assembles one. Without a budget each year is written as ordered JSON
Lines by many tasks instead.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions import format_event_time, instant_micros
from eventmarts.operators.ordering import total_before
from eventmarts.publish.payloads import payload_columns, payload_json
from eventmarts.storage import FileSystem

ENVELOPE_FIXED = len('{"schemaVersion":"2.0","year":,"events":[]}')
NO_YEAR = -1  # stands for events without a local time


class ShardBudgetExceeded(ValueError):
    """A single event is larger than the byte budget of a document."""


def _year() -> Column:
    return F.year("occurred_at")


def _publication_key() -> list[Column]:
    """Within a year: newest UTC instant first (NULL last), then event_key ascending."""
    return [
        F.col("occurred_at_utc").isNull().alias("k0"),
        F.coalesce(-instant_micros("occurred_at_utc"), F.lit(0)).alias("k1"),
        F.col("event_key").alias("k2"),
    ]


def year_sizes(fact: DataFrame) -> DataFrame:
    """year, event_count, and the bytes of all its records and of the longest one.

    Records are ASCII (non-ASCII is escaped), so characters are bytes.
    """
    json_len = F.length(payload_json())
    return fact.select(_year().alias("year"), *payload_columns()).groupBy("year").agg(
        F.count(F.lit(1)).alias("event_count"), F.sum(json_len).alias("record_bytes"), F.max(json_len).alias("longest"))


def _pack(records: DataFrame, room: int) -> DataFrame:
    """Add `part`: the document of its year, numbered from 1, that holds each record.

    The bytes that come before a record say which stretch of the year it begins
    in. A stretch leaves an eighth of the `room` free, so a record of up to that
    size may reach beyond it. A longer one that does so becomes a document of its
    own. So one long event costs at most two documents more, and all others are
    near the budget.
    """
    spare = room // 8
    placed = total_before(records.withColumn("bytes", F.length("json") + 1), "year", [F.col(k) for k in ("k0", "k1", "k2")],
                          "bytes", "start")
    stretch = F.floor(F.col("start") / (room - spare))
    beyond = F.floor((F.col("start") + F.col("bytes") - 1) / (room - spare)) > stretch
    drafted = placed.withColumns({"stretch": stretch, "alone": beyond & (F.col("bytes") > spare)}).drop("start", "bytes")
    in_order = Window.partitionBy("_year").orderBy("_stretch", "_alone")
    names = ("year", "stretch", "alone")
    parts = drafted.select(*[F.col(c).alias(f"_{c}") for c in names]).distinct().withColumn("part", F.row_number().over(in_order))
    return drafted.join(parts, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]).drop(*names[1:], *[f"_{c}" for c in names])


def year_documents(fact: DataFrame, large_years: list[int | None], room: int) -> DataFrame:
    """(year, part, document): events in publication order inside envelopes.

    A year is one document, but `large_years` become several. `room` is what a
    document holds in bytes of records, each with a comma after it.
    """
    records = fact.select(_year().alias("year"), *_publication_key(), *payload_columns()).select(
        "year", "k0", "k1", "k2", payload_json().alias("json"))
    keyed = records.withColumn("part", F.lit(1))
    if large_years:
        large = F.coalesce(F.col("year"), F.lit(NO_YEAR)).isin([NO_YEAR if y is None else y for y in large_years])
        keyed = keyed.where(~large).unionByName(_pack(records.where(large), room))
    gathered = keyed.groupBy("year", "part").agg(
        F.sort_array(F.collect_list(F.struct("k0", "k1", "k2", "json"))).alias("records"))
    year_text = F.coalesce(F.col("year").cast("string"), F.lit("null"))
    return gathered.select(
        "year", "part",
        F.concat(
            F.lit(f'{{"schemaVersion":"{config.SCHEMA_VERSION}","year":'), year_text, F.lit(',"events":['),
            F.array_join(F.transform("records", lambda r: r["json"]), ","),
            F.lit("]}"),
        ).alias("document"),
    )


def write_year_shards(fact: DataFrame, folder: str, max_bytes: int | None = config.MAX_SHARD_BYTES) -> DataFrame:
    """Write each year's events under `folder`/events and return (year, event_count, shard_bytes).

    A year within `max_bytes` is one document, <year>.json. A larger one is cut
    into consecutive documents <year>.json, <year>-2.json and so on, each within
    the budget. Only an event that is over it alone raises ShardBudgetExceeded,
    before anything is written. With `max_bytes=None` each year is written as
    ordered JSON Lines under events/year=<year>/ instead. `shard_bytes` is the
    size of the year's files.
    """
    spark = fact.sparkSession
    fs = FileSystem(spark, folder)
    per_year = year_sizes(fact).collect()  # one small row per year
    written: dict[int | None, int] = {}
    if max_bytes is None:
        _write_json_lines(fact, f"{folder}/events")
        for row in per_year:
            year_dir = f"{folder}/events/{_year_folder(row['year'])}"
            written[row["year"]] = sum(fs.size(f"{year_dir}/{n}") for n in fs.list_names(year_dir) if n.startswith("part-"))
    else:
        room = max_bytes - ENVELOPE_FIXED - len("null") - len("\n")  # four digits are as long
        for row in per_year:
            if row["longest"] > room:
                raise ShardBudgetExceeded(f"an event of {row['year']} needs more than {max_bytes} bytes")
        large_years = [r["year"] for r in per_year if r["record_bytes"] + r["event_count"] - 1 > room]
        staging = f"{folder}/_staging_events"
        year_documents(fact, large_years, room + 1).write.mode("error").partitionBy("year", "part").text(staging)
        fs.mkdirs(f"{folder}/events")

        def move(document: tuple[int | None, str]) -> int:
            year, part_dir = document
            source_dir, part = f"{staging}/{_year_folder(year)}/{part_dir}", part_dir.split("=")[1]
            source = next(n for n in fs.list_names(source_dir) if n.startswith("part-"))
            target = f"{folder}/events/{year or 'null'}{'' if part == '1' else f'-{part}'}.json"
            if not fs.rename(f"{source_dir}/{source}", target):
                raise OSError(f"cannot move a document to {target}")
            return fs.size(target)

        documents = [(r["year"], d) for r in per_year for d in fs.list_names(f"{staging}/{_year_folder(r['year'])}")]
        with ThreadPoolExecutor(max_workers=16) as pool:
            for (year, _), size in zip(documents, pool.map(move, documents)):
                written[year] = written.get(year, 0) + size
        fs.delete_own(staging)
    return spark.createDataFrame(
        [(r["year"], r["event_count"], written[r["year"]]) for r in per_year],
        "year int, event_count long, shard_bytes long")


def _year_folder(year: int | None) -> str:
    return f"year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"


def _write_json_lines(fact: DataFrame, folder: str) -> None:
    rows = fact.select(_year().alias("year"), *_publication_key(), *payload_columns())
    order = [F.col("year"), F.col("k0"), F.col("k1"), F.col("k2")]
    (
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("year", payload_json().alias("value"))
        .write.mode("error").partitionBy("year").text(folder)
    )


def coverage_index(fact: DataFrame, generated_at: str = config.GENERATED_AT) -> DataFrame:
    """The one-row publication index: coverage times and per-year counts.

    One pass over the fact groups it by year, carrying per-year candidates
    for the coverage picks; a second aggregation over that table (one row
    per year) builds the index.
    """
    micros = instant_micros("occurred_at_utc")
    text = format_event_time("occurred_at", "occurred_at_utc_offset")
    timed = F.col("occurred_at_utc").isNotNull()
    confirmed = F.col("record_status") == config.CONFIRMED_STATUS
    preliminary = F.col("record_status") == config.PRELIMINARY_STATUS

    def pick(condition: Column, newest: bool) -> Column:
        order = -micros if newest else micros
        return F.min(F.when(condition & timed, F.struct(order.alias("o"), F.col("event_key").alias("k"),
                                                          text.alias("t"))))

    per_year = fact.groupBy(_year().alias("year")).agg(
        F.count(F.lit(1)).alias("count"),
        pick(confirmed, True).alias("ct"),
        pick(preliminary, False).alias("pf"),
        pick(preliminary, True).alias("pt"),
        F.count_if(preliminary).alias("pc"),
    )
    index = per_year.agg(
        F.min("ct").getField("t").alias("confirmedThrough"),
        F.min("pf").getField("t").alias("preliminaryFrom"),
        F.min("pt").getField("t").alias("preliminaryThrough"),
        F.sum("pc").cast("long").alias("preliminaryCount"),
        F.sort_array(F.collect_list(F.struct(
            F.col("year").isNull().alias("n"), (-F.col("year")).alias("o"), "year", "count",
        ))).alias("years"),
    )
    return index.select(
        F.lit(config.SCHEMA_VERSION).alias("schemaVersion"),
        F.lit(config.SOURCE_MODE).alias("sourceMode"),
        F.lit(generated_at).alias("generatedAt"),
        F.lit(config.SOURCE_COVERAGE).alias("sourceCoverage"),
        F.struct(
            "confirmedThrough", "preliminaryFrom", "preliminaryThrough",
            F.coalesce("preliminaryCount", F.lit(0)).cast("long").alias("preliminaryCount"),
        ).alias("eventCoverage"),
        F.transform("years", lambda y: F.struct(y["year"].alias("year"), y["count"].alias("count")))
        .alias("eventYearIndex"),
    )


def write_coverage_index(fact: DataFrame, folder: str, generated_at: str = config.GENERATED_AT) -> DataFrame:
    """Write `folder`/index.json and return the index row.

    Fails when the per-year counts do not add up to the fact's row count.
    """
    spark = fact.sparkSession
    index = coverage_index(fact, generated_at)
    row = index.collect()[0]  # one row
    total = fact.count()
    counted = sum(item["count"] for item in row["eventYearIndex"])
    if counted != total:
        raise ValueError(f"index counts {counted} do not add up to {total} events")
    staging = f"{folder}/_staging_index"
    spark.createDataFrame([row], index.schema).select(
        F.to_json(F.struct(*index.columns), {"ignoreNullFields": "false",
                                             "writeNonAsciiCharacterAsCodePoint": "true"})
    ).coalesce(1).write.mode("error").text(staging)
    fs = FileSystem(spark, folder)
    part = [n for n in fs.list_names(staging) if n.startswith("part-")][0]
    if not fs.rename(f"{staging}/{part}", f"{folder}/index.json"):
        raise OSError(f"cannot move the index to {folder}/index.json")
    fs.delete_own(staging)
    return spark.createDataFrame([row], index.schema)
