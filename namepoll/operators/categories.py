"""Filter and group a final ranking by site or by a manually maintained category list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.functions.names import ascii_lower, normalize_name, self_and_parents
from namepoll.operators.ordering import top_n_per_group, number_rows
from namepoll.operators.skew import skew_safe_join
from namepoll.operators.suffixes import SuffixRules
from namepoll.operators.traffic import DOMAIN_KEY

INFRASTRUCTURE_CATEGORIES = ("cdn", "api")


def categorize(ranking: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the `category` of each domain's most specific matching entry, dropping unmatched rows.

    Among entries for the same name, exact entries take precedence over those that include
    subdomains. Remaining ties are broken by category in ascending order.
    """
    precedence = F.struct(-F.length("listed_name"), "with_subdomains", "category")
    grouped_matches = _join_matching_categories(ranking, categories).groupBy(
        *ranking.columns
    )
    return grouped_matches.agg(F.min(precedence)["category"].alias("category"))


def exclude_categories(
    ranking: DataFrame,
    categories: DataFrame,
    excluded: Sequence[str] = INFRASTRUCTURE_CATEGORIES,
) -> DataFrame:
    """Drop domains matching any excluded category and re-rank; `full_rank` is the original rank."""
    excluded_entries = categories.filter(F.col("category").isin(list(excluded)))
    filtered = ranking.join(
        _join_matching_categories(ranking.select(*DOMAIN_KEY), excluded_entries),
        DOMAIN_KEY,
        "left_anti",
    )
    filtered = filtered.withColumnRenamed("rank", "full_rank")
    return number_rows(filtered, ["pdate"], ["full_rank"], "rank")


def select_top_per_site(ranking: DataFrame, suffixes: SuffixRules) -> DataFrame:
    """Keep the top-ranked domain per day and `site` and re-rank; `full_rank` is the original rank.

    The site is the second-level domain, falling back to the normalized name if there is none.
    `name_cnt` is the number of ranked domains in the site.
    """
    domains = suffixes.with_sld(
        ranking.withColumn("name", normalize_name(F.col("domain"))), "name"
    )
    sites = domains.groupBy("pdate", F.coalesce("sld", "name").alias("site")).agg(
        F.min("rank").alias("full_rank"), F.count("*").alias("name_cnt")
    )
    top_domains = sites.join(
        ranking.withColumnRenamed("rank", "full_rank"), ["full_rank", "pdate"]
    )
    top_domains = top_domains.select(
        *DOMAIN_KEY, "site", "name_cnt", "score", "full_rank"
    )
    return number_rows(top_domains, ["pdate"], ["full_rank"], "rank")


def select_top_per_category(
    ranking: DataFrame, categories: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` domains per day and category, numbered in `category_rank`."""
    categorized = categorize(ranking, categories)
    top_domains = top_n_per_group(
        categorized, ["pdate", "category"], ["rank"], count, "category_rank"
    )
    return top_domains.select(
        "pdate", "category", "domain", "score", "rank", "category_rank"
    )


def _join_matching_categories(ranking: DataFrame, categories: DataFrame) -> DataFrame:
    """Join each row to the entries for its domain and to parent entries that include subdomains."""
    entries = (
        categories.filter(F.col("category").isNotNull())
        .groupBy(
            ascii_lower(F.col("listed_name")).alias("listed_name"), "with_subdomains"
        )
        .agg(F.min("category").alias("category"))
    )
    lowercased = ranking.withColumn("lowered", ascii_lower(F.col("domain")))
    candidates = lowercased.withColumn(
        "listed_name", F.explode(self_and_parents(F.col("lowered")))
    )
    is_match = F.col("with_subdomains") | (F.col("listed_name") == F.col("lowered"))
    return skew_safe_join(candidates, entries, ["listed_name"]).filter(is_match)
