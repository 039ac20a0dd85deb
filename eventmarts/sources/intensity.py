"""The tornado intensity dimension: thirteen rating definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmarts.schemas import INTENSITY_SCHEMA

_F_NOTE = "F-scale wind estimate inferred from damage, not a direct wind measurement."
_EF_NOTE = "EF-scale three-second gust estimate inferred from damage, not a direct wind measurement."
_UNKNOWN_NOTE = "No rating-based wind estimate is available."

# Rating code, scale, value, class, low and high wind estimate (mph), note.
# F4 and F5 share 260 mph as published; EF5 has no upper bound.
INTENSITY_ROWS: tuple[tuple, ...] = (
    ("F0", "F", 0, "Weak", 40, 72, _F_NOTE),
    ("F1", "F", 1, "Weak", 73, 112, _F_NOTE),
    ("F2", "F", 2, "Strong", 113, 157, _F_NOTE),
    ("F3", "F", 3, "Strong", 158, 206, _F_NOTE),
    ("F4", "F", 4, "Violent", 207, 260, _F_NOTE),
    ("F5", "F", 5, "Violent", 260, 318, _F_NOTE),
    ("EF0", "EF", 0, "Weak", 65, 85, _EF_NOTE),
    ("EF1", "EF", 1, "Weak", 86, 110, _EF_NOTE),
    ("EF2", "EF", 2, "Strong", 111, 135, _EF_NOTE),
    ("EF3", "EF", 3, "Strong", 136, 165, _EF_NOTE),
    ("EF4", "EF", 4, "Violent", 166, 200, _EF_NOTE),
    ("EF5", "EF", 5, "Violent", 201, None, _EF_NOTE),
    ("Unknown", "Unknown", None, "Unknown", None, None, _UNKNOWN_NOTE),
)


def intensity_dimension(spark: SparkSession) -> DataFrame:
    """The rating definitions as a small DataFrame with a declared schema."""
    return spark.createDataFrame(list(INTENSITY_ROWS), INTENSITY_SCHEMA)
