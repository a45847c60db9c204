"""French and Dutch text formatting for cards and shelf labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    transform,
    when,
)

LANGUAGES = ("fr", "nl")

# Maximum length of a name on a card, in characters.
NAME_WIDTH = 42

# Format strings by label and language. U+00A0 is a no-break space and U+2212 a minus sign.
LABEL_TEMPLATES = {
    "reason": {
        "fr": "%s unités. Vente prévue\u00a0: %s. Expire dans %sh.",
        "nl": "%s stuks. Verwachte verkoop\u00a0: %s. Vervalt in %su.",
    },
    "discount": {"fr": "\u2212%s\u00a0%%", "nl": "\u2212%s\u00a0%%"},
    "confidence": {"fr": "%s\u00a0%% confiance", "nl": "%s\u00a0%% betrouwbaarheid"},
    "expiry": {"fr": "Expire dans %sh", "nl": "Vervalt in %su"},
    "stock": {"fr": "%s unités", "nl": "%s stuks"},
}

# Text shown to store staff when a model feature is a reason for a discount.
FEATURE_PHRASES = {
    "inventory_age_days": {"fr": "stock ancien", "nl": "oud voorraad"},
    "stock_pressure": {"fr": "stock élevé", "nl": "hoge voorraad"},
    "hour_of_day": {"fr": "fin de journée", "nl": "einde dag"},
    "sales_velocity_7d": {"fr": "ventes en baisse", "nl": "dalende verkoop"},
    "weather_signal": {"fr": "météo défavorable", "nl": "slecht weer"},
    "price_history_mean": {
        "fr": "historique prix stable",
        "nl": "stabiele prijshistorie",
    },
}


def format_label(label: str, lang: Column, *values: Column) -> Column:
    """Render a ``LABEL_TEMPLATES`` entry in the row's language with the given values."""
    templates = LABEL_TEMPLATES[label]
    return coalesce(
        *(
            when(lang == code, format_string(templates[code], *values))
            for code in LANGUAGES
        )
    )


def format_feature_reasons(features: Column, lang: str) -> Column:
    """Map an array of feature names to localized phrases and join them into one line."""
    phrase_map = map_from_arrays(
        lit(list(FEATURE_PHRASES)),
        lit([texts[lang] for texts in FEATURE_PHRASES.values()]),
    )
    return array_join(transform(features, lambda feature: phrase_map[feature]), " · ")


def plain_number(quantity: Column) -> Column:
    """Format a decimal without trailing fractional zeros, e.g. ``17`` or ``2.5``."""
    return regexp_replace(quantity.cast("string"), r"\.0*\z|(\.[0-9]*[1-9])0+\z", "$1")


def nearest_whole(value: Column) -> Column:
    """Round a double to the nearest integer, with ties toward positive infinity."""
    floor = F.floor(value)
    return floor + (value - floor >= 0.5).cast("long")


def to_whole_percent(fraction: Column) -> Column:
    """Convert a fraction to an integer percentage, e.g. 0.3 to 30."""
    return F.round(fraction * 100).cast("int")


def format_euros(price: Column) -> Column:
    """Prefix a two-decimal price with the euro sign."""
    return concat(lit("€"), price.cast("string"))


def shortened_name(name: Column, width: int = NAME_WIDTH) -> Column:
    """Truncate a name longer than ``width`` at the last whitespace that fits and add an ellipsis."""
    prefix = regexp_replace(name.substr(1, width), r"(?U)\s+\S*\z", "")
    return when(length(name) > width, concat(prefix, lit("…"))).otherwise(name)
