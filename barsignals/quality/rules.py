"""Declarative data quality rules: row-level conditions, unique keys and foreign keys."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from barsignals.operators.joins import join_dimension
from barsignals.sources.scratch import materialize_if_large


@dataclass(frozen=True)
class RowRule:
    """Row-level rule that fails for each row where the SQL condition ``broken`` is true."""

    name: str
    broken: str

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.broken)

    def passing(self, candidates: DataFrame, df: DataFrame) -> DataFrame:
        return candidates.filter(f"({self.broken}) IS NOT TRUE")


@dataclass(frozen=True)
class UniqueKey:
    """Uniqueness rule that fails once per duplicate key. Every row with that key is a violation."""

    key: Sequence[str]
    name: str = "unique_key"

    def violations(self, df: DataFrame) -> DataFrame:
        return self._against_shared_keys(df, df, "left_semi")

    def passing(self, candidates: DataFrame, df: DataFrame) -> DataFrame:
        return self._against_shared_keys(candidates, df, "left_anti")

    def with_failures(self, key_counts: DataFrame) -> DataFrame:
        return key_counts.selectExpr("*", f"IF(count > 1, 1, 0) AS {self.name}")

    def _against_shared_keys(
        self, candidates: DataFrame, df: DataFrame, how: str
    ) -> DataFrame:
        key_expr = f"struct({', '.join(self.key)}) AS _key"
        duplicate_keys = (
            df.groupBy(*self.key).count().filter("count > 1").selectExpr(key_expr)
        )
        keyed = candidates.selectExpr("*", key_expr)
        return join_dimension(
            keyed,
            materialize_if_large(duplicate_keys),
            "_key",
            how,
            spread_by=", ".join(df.columns),
        ).drop("_key")


@dataclass(frozen=True)
class ForeignKey:
    """Referential integrity rule that fails for each row whose key is missing from ``parent``."""

    key: Sequence[str]
    parent: DataFrame
    name: str = "relationship"

    def violations(self, df: DataFrame) -> DataFrame:
        return self._against_parent(df, "left_anti")

    def passing(self, candidates: DataFrame, df: DataFrame) -> DataFrame:
        return self._against_parent(candidates, "left_semi")

    def with_failures(self, key_counts: DataFrame) -> DataFrame:
        parent_keys = (
            self.parent.selectExpr(*self.key)
            .distinct()
            .selectExpr("*", "true AS _known")
        )
        joined = key_counts.join(parent_keys, list(self.key), "left")
        return joined.selectExpr(
            *key_counts.columns, f"IF(_known, 0, count) AS {self.name}"
        )

    def _against_parent(self, df: DataFrame, how: str) -> DataFrame:
        parent_keys = self.parent.selectExpr(*self.key)
        return join_dimension(
            df, parent_keys, self.key, how, spread_by=", ".join(df.columns)
        ).selectExpr(*df.columns)


Rule = RowRule | UniqueKey | ForeignKey


def not_null(*columns: str) -> list[RowRule]:
    return [RowRule(f"not_null_{column}", f"{column} IS NULL") for column in columns]


def accepted_values(column: str, values: Iterable[str]) -> RowRule:
    quoted_values = ", ".join(f"'{value}'" for value in values)
    return RowRule(
        "accepted_values", f"{column} IS NULL OR {column} NOT IN ({quoted_values})"
    )


def explode_violations(
    df: DataFrame, rules: Iterable[RowRule], output_col: str
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in ``output_col``."""
    violation_exprs = ", ".join(
        f"IF({rule.broken}, '{rule.name}', NULL)" for rule in rules
    )
    return df.selectExpr(
        "*", f"explode(array({violation_exprs})) AS {output_col}"
    ).filter(f"{output_col} IS NOT NULL")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


@dataclass(frozen=True)
class RuleSuite:
    """A set of data quality rules for the ``rows`` of one ``model``."""

    model: str
    rows: DataFrame
    rules: Sequence[Rule]

    def report(self) -> DataFrame:
        """Return one result row per rule, even for an empty table.

        Row rules share one scan, and rules on the same key share one aggregation.
        """
        test_exprs = ", ".join(
            f"struct('{rule.name}' AS test, count_if({rule.broken}) AS failures)"
            for rule in self.rules
            if isinstance(rule, RowRule)
        )
        results = [
            self.rows.selectExpr(
                "count(1) AS rows_checked", f"array({test_exprs}) AS tests"
            )
        ]
        keys = dict.fromkeys(
            tuple(rule.key) for rule in self.rules if not isinstance(rule, RowRule)
        )
        results += map(self._key_tests, keys)
        return (
            union_all(results)
            .selectExpr(
                "max(rows_checked) AS rows_checked",
                "flatten(collect_list(tests)) AS tests",
            )
            .selectExpr("rows_checked", "inline(tests)")
            .selectExpr(
                f"'{self.model}' AS model",
                "test",
                "rows_checked",
                "failures",
                "failures = 0 AS passed",
            )
        )

    def violations(self, rule_name: str) -> DataFrame:
        """Return the rows that violate the named rule, serialized as JSON in ``record``."""
        json_options = """map('ignoreNullFields', 'false', 'timeZone', 'UTC',
                         'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"""
        return self._breaking(rule_name).selectExpr(
            f"'{self.model}' AS model",
            f"'{rule_name}' AS test",
            f"to_json(struct(*), {json_options}) AS record",
        )

    def passing(self, rule_names: Sequence[str]) -> DataFrame:
        """Return the rows that pass all of the named rules."""
        selected_rules = (rule for rule in self.rules if rule.name in rule_names)
        return reduce(
            lambda candidates, rule: rule.passing(candidates, self.rows),
            selected_rules,
            self.rows,
        )

    def _key_tests(self, key: tuple[str, ...]) -> DataFrame:
        rules = [
            rule
            for rule in self.rules
            if not isinstance(rule, RowRule) and tuple(rule.key) == key
        ]
        key_counts = reduce(
            lambda df, rule: rule.with_failures(df),
            rules,
            self.rows.groupBy(*key).count(),
        )
        test_exprs = ", ".join(
            f"struct('{rule.name}' AS test, nvl(sum({rule.name}), 0) AS failures)"
            for rule in rules
        )
        return key_counts.selectExpr(
            "0L AS rows_checked", f"array({test_exprs}) AS tests"
        )

    def _breaking(self, rule_name: str) -> DataFrame:
        return next(rule for rule in self.rules if rule.name == rule_name).violations(
            self.rows
        )
