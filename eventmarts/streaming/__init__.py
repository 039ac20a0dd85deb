"""Continuous ingestion of landed report files and archive revisions."""
