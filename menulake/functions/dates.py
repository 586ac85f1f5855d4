"""Review dates: relative (``20 days ago``) or absolute (``Dec 05, 2022``) phrases to DATE.

Phrases are resolved against an anchor date, the day the reviews were scraped.  Only
days, months and hours resolve among relative units (hours give the anchor whatever the
amount); absolute dates need a case-sensitive English month abbreviation, a two-digit
day and a four-digit year.  ``one`` is replaced by ``1`` everywhere first, even inside
words, and ``yesterday`` means ``1 days ago``.  Anything else gives NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ANCHOR = dt.date(2023, 2, 15)

# English month abbreviations and their month numbers, as review pages print them.
MONTHS = {
    "Jan": "01", "Feb": "02", "Mar": "03", "Apr": "04", "May": "05", "Jun": "06",
    "Jul": "07", "Aug": "08", "Sep": "09", "Oct": "10", "Nov": "11", "Dec": "12",
}

FIRST_DAY = dt.date(1, 1, 1)
LAST_DAY = dt.date(9999, 12, 31)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_tokens(phrase) -> tuple[Column, Column, Column]:
    """The first three space-separated tokens after the ``one`` and ``yesterday`` rewrites."""
    t = F.replace(_col(phrase), F.lit("one"), F.lit("1"))
    t = F.replace(t, F.lit("yesterday"), F.lit("1 days ago"))
    parts = F.split(t, " ")
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)


def review_date(phrase, anchor: dt.date = DEFAULT_ANCHOR) -> Column:
    """DATE of a review's date phrase, anchored at ``anchor``; NULL when it does not resolve."""
    t0, t1, t2 = date_tokens(phrase)
    anchor_col = F.lit(anchor)
    amount = F.when(t0.rlike(r"^[+-]?[0-9]+$"), t0.try_cast("bigint"))
    # The amounts that keep the date within years 1 to 9999; compared as BIGINT, so nothing overflows.
    in_days = amount.between(-(LAST_DAY - anchor).days, (anchor - FIRST_DAY).days)
    month_no = anchor.year * 12 + anchor.month - 1
    in_months = amount.between(month_no - (9999 * 12 + 11), month_no - 12)
    by_days = F.date_sub(anchor_col, F.when(in_days, amount).cast("int"))
    by_months = F.add_months(anchor_col, -F.when(in_months, amount).cast("int"))
    relative = (
        F.when(t1.isin("day", "days"), by_days)
        .when(t1.isin("month", "months"), by_months)
        .when(t1.isin("hour", "hours"), anchor_col)
    )
    month = F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])[t0]
    day = F.replace(t1, F.lit(","), F.lit(""))
    year = F.when(t2.rlike(r"^[+-]?[0-9]+$"), t2.try_cast("int"))
    text = F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), month, F.lit("-"), day)
    absolute = F.when(
        month.isNotNull() & day.rlike(r"^[0-9]{2}$") & year.between(1000, 9999),
        F.try_to_date(text, "yyyy-MM-dd"),
    )
    resolved = F.when(t2 == "ago", relative).otherwise(absolute)
    in_range = F.year(resolved).between(1, 9999)
    return F.when(t2.isNotNull() & in_range, resolved)


def review_date_sql(phrase: str, anchor: dt.date = DEFAULT_ANCHOR) -> str:
    """Reference DuckDB expression for ``review_date`` of the text expression ``phrase``."""
    t = f"string_split(replace(replace({phrase}, 'one', '1'), 'yesterday', '1 days ago'), ' ')"
    a = f"DATE '{anchor.isoformat()}'"
    amount = f"(CASE WHEN regexp_full_match({t}[1], '[+-]?[0-9]+') THEN try_cast({t}[1] AS BIGINT) END)"
    in_days = f"BETWEEN {-(LAST_DAY - anchor).days} AND {(anchor - FIRST_DAY).days}"
    month_first = anchor.year * 12 + anchor.month - 1
    in_months = f"BETWEEN {month_first - (9999 * 12 + 11)} AND {month_first - 12}"
    months = ", ".join(f"'{k}'" for k in MONTHS)
    month_no = "CASE " + " ".join(f"WHEN {t}[1] = '{k}' THEN '{v}'" for k, v in MONTHS.items()) + " END"
    day = f"replace({t}[2], ',', '')"
    year = f"(CASE WHEN regexp_full_match({t}[3], '[+-]?[0-9]+') THEN try_cast({t}[3] AS INTEGER) END)"
    return f"""(CASE WHEN len({t}) >= 3 THEN (CASE
      WHEN {t}[3] = 'ago' THEN (CASE
        WHEN {t}[2] IN ('day', 'days') AND {amount} {in_days} THEN CAST({a} - CAST({amount} AS INTEGER) AS DATE)
        WHEN {t}[2] IN ('month', 'months') AND {amount} {in_months}
          THEN CAST({a} - to_months(CAST({amount} AS INTEGER)) AS DATE)
        WHEN {t}[2] IN ('hour', 'hours') THEN {a} END)
      WHEN {t}[1] IN ({months}) AND regexp_full_match({day}, '[0-9]{{2}}') AND {year} BETWEEN 1000 AND 9999
        THEN CAST(try_strptime(CAST({year} AS VARCHAR) || '-' || ({month_no}) || '-' || {day}, '%Y-%m-%d') AS DATE)
      END) END)"""


REVIEW_DATES_SQL = f"SELECT id, timestamp, {review_date_sql('timestamp')} AS date FROM reviews"
