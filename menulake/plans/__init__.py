"""Curation jobs: raw listing, menu and review tables to the six curated tables."""
