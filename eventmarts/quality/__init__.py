"""Data-quality checks: each returns its violating rows, so an empty result passes."""
