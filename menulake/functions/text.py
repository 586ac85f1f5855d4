"""Text cleaners for scraped fields, URLs, user pseudonyms and lake object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spell_percent(c, replacement: str = "percent") -> Column:
    """Spell ``%`` out: listing cards use ``percent``, menu headers `` percent``."""
    return F.replace(_col(c), F.lit("%"), F.lit(replacement))


def sanitize_menu_text(c) -> Column:
    """Dish text as the menu scraper stores it: ``)``, ``"`` and ``%`` become spaces."""
    return F.translate(_col(c), ')"%', "   ")


def sanitize_veg_flag(c) -> Column:
    """Veg flag attribute as stored: ``"``, ``)`` and ``(`` become spaces."""
    return F.translate(_col(c), '")(', "   ")


def sanitize_review_text(c) -> Column:
    """Review text as stored: ``%`` spelled ``percent``, ``"`` removed, parentheses as spaces."""
    spelled = F.replace(_col(c), F.lit("%"), F.lit("percent"))
    return F.translate(F.replace(spelled, F.lit('"'), F.lit("")), ")(", "  ")


def strip_tags(c) -> Column:
    """Delete every span from ``<`` to the next ``>``; a ``<`` with no later ``>`` stays.

    Entities stay encoded and neighbouring words may join: ``1 < 2 and 3 > 2`` gives ``1  2``.
    """
    return F.regexp_replace(_col(c), r"<[^>]*>", "")


def pseudonymize_user(c) -> Column:
    """32-bit Murmur3 (seed 42) of the user name, as Spark's ``hash``; NULL gives 42."""
    return F.hash(_col(c))


def menu_url(path, origin: str) -> Column:
    """Absolute menu page URL: the site origin followed by the listing path."""
    return F.concat(F.lit(origin), _col(path))


def review_url(path, origin: str) -> Column:
    """Review landing URL: every ``order`` deleted from the path, origin prefixed, ``reviews`` appended."""
    return F.concat(F.lit(origin), F.replace(_col(path), F.lit("order"), F.lit("")), F.lit("reviews"))


def review_page_url(landing, page) -> Column:
    """Numbered review page URL under a review landing URL."""
    return F.concat(_col(landing), F.lit("?page="), _col(page).cast("string"),
                    F.lit("&sort=dd&filter=reviews-dd"))


def lake_object_key(object_key) -> Column:
    """Lake key of a landed object: first path segment, file name up to its first dot, ``.parquet``.

    ``reviews/2023/part.v1.csv`` gives ``reviews/part.parquet``; a key without ``/`` uses
    the whole key as both parts, so ``a.csv`` gives ``a.csv/a.parquet``.
    """
    k = _col(object_key)
    first = F.substring_index(k, "/", 1)
    last = F.substring_index(k, "/", -1)
    return F.concat(first, F.lit("/"), F.substring_index(last, ".", 1), F.lit(".parquet"))


def key_prefix(object_key) -> Column:
    """Object key up to its first ``/``, or the whole key when it has none."""
    return F.substring_index(_col(object_key), "/", 1)
