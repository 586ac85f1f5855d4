"""Analyses over curated and raw tables: cuisines, dishes, ratings, reviewers and data quality."""
