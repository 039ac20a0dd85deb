"""Severe-weather event marts on Spark.

Cleans a confirmed storm-event archive and a feed of preliminary tornado
reports, merges them into one contract-checked event fact, computes annual,
county and seasonal rollups, checks data quality, and publishes versioned
JSON by year. Build-artifact archives are summarised for a project explorer.
"""

__version__ = "0.1.0"
