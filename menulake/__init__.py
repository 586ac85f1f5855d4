"""menulake: a Spark-native lake for food-delivery listings, menus and reviews.

The package turns stored web pages and raw scraper exports into clean, queryable
tables.  Every public function is either a ``Column -> Column`` cleaner
(``menulake.functions``) or a ``DataFrame -> DataFrame`` job step
(``menulake.operators``, ``menulake.plans``, ``menulake.analytics``); sources and
sinks live in ``menulake.sources`` and streaming jobs in ``menulake.streaming``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "analytics", "ml"]
