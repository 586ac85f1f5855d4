"""Column cleaners: each takes and returns a Spark ``Column`` and runs inside codegen."""

from menulake.functions.dates import review_date
from menulake.functions.numbers import (
    cost_for_one,
    item_cost,
    lenient_float,
    lenient_int,
    orders_placed,
    stars,
)
from menulake.functions.text import (
    lake_object_key,
    menu_url,
    pseudonymize_user,
    review_url,
    sanitize_menu_text,
    sanitize_review_text,
    sanitize_veg_flag,
    spell_percent,
    strip_tags,
)

__all__ = [
    "review_date", "cost_for_one",
    "item_cost", "lenient_float", "lenient_int", "orders_placed", "stars", "lake_object_key",
    "menu_url", "pseudonymize_user", "review_url", "sanitize_menu_text", "sanitize_review_text",
    "sanitize_veg_flag", "spell_percent", "strip_tags",
]
