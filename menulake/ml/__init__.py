"""Models over the lake's text and restaurant tables, trained and applied with Spark ML."""
