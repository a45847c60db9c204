"""Training data mixture: the sources in each domain and their sampling weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from shelfprice.llm.mixing import WILDCARD, MixtureConfig

DOMAINS = {
    "news": ("src10", "src11", "src12", "src13"),
    "reference": ("src14", "src15", "src16"),
    "books": ("src17", "src18", "src19"),
}
OTHER_DOMAIN = "web"

# Weights are percentages. Unlisted languages default to 1; sources within a language are weighted
# equally.
TRAINING_MIXTURE = MixtureConfig(
    weights={
        ("web",): 45,
        ("news",): 20,
        ("reference",): 20,
        ("books",): 15,
        (WILDCARD, "en"): 50,
        (WILDCARD, "de"): 17,
        (WILDCARD, "fr"): 17,
        (WILDCARD, "es"): 16,
    },
    max_epochs=2,
)


def get_mixture_levels(domains: Mapping[str, Sequence[str]] = DOMAINS) -> list[Column]:
    """Return the domain, language and source columns. Unlisted sources map to ``OTHER_DOMAIN``."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in domains.items()
    )
    return [coalesce(*domain_cases, lit(OTHER_DOMAIN)), col("lang"), col("source")]
