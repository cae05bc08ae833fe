"""Match domain names against suffix rules.

A rule is plain (`co.test`), has wildcard labels (`*.zone.test`) or is an exception to a wildcard
(`!city.zone.test`). Its *shape* is its label count and wildcard positions. A domain can match only
one pattern per shape, so matching takes a few equi-joins regardless of the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.functions.names import labels, last_labels
from namepoll.operators.skew import broadcast_if_small

RuleShape = tuple[bool, ...]


class SuffixRules:
    """Matches normalized domain names against the rules in a table's `suffix_rule` column."""

    def __init__(self, suffix_rules: DataFrame):
        self.table = suffix_rules.select(
            "suffix_rule",
            F.regexp_replace("suffix_rule", r"\A!", "").alias("_pattern"),
            F.col("suffix_rule").startswith("!").alias("_exception"),
        )
        wildcard_flags = F.transform(
            labels(F.col("_pattern")), lambda label: label == "*"
        )
        shape_counts = (
            self.table.groupBy(wildcard_flags.alias("shape")).count().collect()
        )
        self._shapes: list[RuleShape] = sorted(
            tuple(shape) for shape, _ in shape_counts
        )
        self._rule_count = sum(count for _, count in shape_counts)

    def with_sld(
        self, df: DataFrame, domain_col: str, sld_col: str = "sld"
    ) -> DataFrame:
        """Add the second-level domain (SLD) of `domain_col`: its suffix plus one label.

        The suffix is determined by the longest matching exception, falling back to the longest
        rule, then the last label. The SLD is null for a bare suffix or a domain with an empty label.
        """
        patterns = self.table.groupBy("_pattern").agg(
            F.max("_exception").alias("_exception")
        )
        patterns = broadcast_if_small(patterns, self._rule_count)
        null_int = F.lit(None).cast("int")
        matched = df.withColumns(
            {
                "_labels": labels(F.col(domain_col)),
                "_by_exception": null_int,
                "_by_rule": null_int,
            }
        )
        for shape in sorted(self._shapes, key=len):
            exception_depth = F.when(F.col("_exception"), len(shape))
            rule_depth = F.when(~F.col("_exception"), len(shape) + 1)
            depth_cols = {
                "_by_exception": F.coalesce(exception_depth, "_by_exception"),
                "_by_rule": F.coalesce(rule_depth, "_by_rule"),
            }
            candidates = matched.withColumn(
                "_pattern", _candidate_rule(F.col("_labels"), shape)
            )
            matched = (
                candidates.join(patterns, "_pattern", "left")
                .withColumns(depth_cols)
                .drop("_exception")
            )
        depth = F.coalesce("_by_exception", "_by_rule", F.lit(2))
        has_sld = (F.size("_labels") >= depth) & ~F.array_contains("_labels", "")
        sld = F.when(has_sld, last_labels(F.col(domain_col), depth))
        return matched.select(*df.columns, sld.alias(sld_col))

    def matches(self, df: DataFrame, domain_col: str) -> DataFrame:
        """Return one row per input row and matching rule, including nested rules."""
        with_labels = df.withColumn("_labels", labels(F.col(domain_col)))
        patterns = F.array(
            *(_candidate_rule(F.col("_labels"), shape) for shape in self._shapes)
        )
        distinct_patterns = F.array_distinct(patterns.cast("array<string>"))
        candidates = with_labels.select(
            *df.columns, F.explode(distinct_patterns).alias("_pattern")
        )
        rules = broadcast_if_small(self.table, self._rule_count)
        return candidates.join(rules, "_pattern").select(*df.columns, "suffix_rule")


def _candidate_rule(domain_labels: Column, shape: RuleShape) -> Column:
    """Build the only pattern of this shape the domain can match, or null if it has too few labels."""
    pattern_labels = [
        F.lit("*") if is_wildcard else F.try_element_at(domain_labels, F.lit(index))
        for index, is_wildcard in enumerate(shape, -len(shape))
    ]
    return F.when(
        F.size(domain_labels) >= len(shape), F.concat_ws(".", *pattern_labels)
    )
