"""The confirmed storm-event archive: scope filter and the raw confirmed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions import blank_to_null, damage_usd, state_code, with_local_time_text
from eventmarts.schemas import RAW_CONFIRMED_COLUMNS
from eventmarts.sources.archive import data_year_of, newest_revision_rows

DETAIL_COLUMNS = config.FEED_COLUMNS + ("file_name",)


def filter_confirmed_scope(details: DataFrame, event_type: str = config.CONFIRMED_EVENT_TYPE,
                           states: tuple[str, ...] = config.SCOPE_STATES) -> DataFrame:
    """Keep tornado rows of the in-scope states, with the state normalised to its code.

    The type must match exactly ('tornado' and 'Tornado ' are other types).
    Full state names in any case become codes; other text is kept as it is,
    so 'AL' is in scope and 'al' is not. Repeated rows stay.
    """
    code = state_code("state")
    return (
        details.where((F.col("event_type") == event_type) & code.isin(*states))
        .withColumn("state", code)
        .select(*DETAIL_COLUMNS)
    )


def load_raw_confirmed(details: DataFrame, as_of_year: int = config.AS_OF_YEAR,
                       newest_only: bool = True, provenance: bool = False) -> DataFrame:
    """Rows of the raw confirmed table: in-scope tornadoes with parsed local time and damage.

    Reads only each data year's newest revision (unless `newest_only` is
    false, for a batch that is already one chosen file). Empty text is NULL.
    The local time becomes ISO text carrying the zone's offset, damage
    amounts become dollars, and the source URL is stamped. With `provenance`
    the archive `file_name` and its `data_year` are kept as well.
    """
    rows = newest_revision_rows(details) if newest_only else details
    rows = rows.where(F.col("event_type") == config.CONFIRMED_EVENT_TYPE)  # on the raw text, so the scan skips the rest
    cleaned = rows.select(*[blank_to_null(c).alias(c) for c in DETAIL_COLUMNS])
    scoped = filter_confirmed_scope(cleaned)
    parsed = with_local_time_text(scoped, "begin_date_time", "cz_timezone", "occurred_at", as_of_year)
    columns = {
        "event_id": F.col("event_id"),
        "event_type": F.col("event_type"),
        "state": F.col("state"),
        "county": F.col("cz_name"),
        "occurred_at": F.col("occurred_at"),
        "cz_timezone": F.col("cz_timezone"),
        "begin_location": F.col("begin_location"),
        "end_location": F.col("end_location"),
        "tor_f_scale": F.col("tor_f_scale"),
        "tor_length": F.col("tor_length"),
        "tor_width": F.col("tor_width"),
        "begin_lat": F.col("begin_lat"),
        "begin_lon": F.col("begin_lon"),
        "end_lat": F.col("end_lat"),
        "end_lon": F.col("end_lon"),
        "injuries_direct": F.col("injuries_direct"),
        "deaths_direct": F.col("deaths_direct"),
        "property_damage_usd": damage_usd("damage_property"),
        "crop_damage_usd": damage_usd("damage_crops"),
        "event_narrative": F.col("event_narrative"),
        "source_url": F.lit(config.CONFIRMED_SOURCE_URL),
    }
    out = [columns[name].alias(name) for name in RAW_CONFIRMED_COLUMNS]
    if provenance:
        out += [F.col("file_name"), data_year_of("file_name").alias("data_year")]
    return parsed.select(*out)


def write_raw_confirmed(raw: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the raw confirmed table, partitioned by archive data year.

    `overwrite` replaces the table, `append` adds rows without any
    deduplication. The partitioning lets a revised year be replaced alone.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    raw.write.mode(mode).partitionBy("data_year").parquet(path)
