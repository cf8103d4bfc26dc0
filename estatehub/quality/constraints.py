"""Not-null, uniqueness, accepted-value and relationship rules over the hub's tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.operators.joins import (
    flag_duplicate_keys,
    values_to_dataframe,
    lookup,
    union_tagged,
)
from estatehub.plans.hub import Hub
from estatehub.settings import Settings

TableLoader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Rule:
    """A constraint on one `column` of a `table` whose rows are identified by `key`."""

    name: str
    table: str
    key: str
    column: str

    def broken_by(self, df: DataFrame, load_table: TableLoader) -> DataFrame:
        """Return the violating rows of `df`, which has the columns ``row_key`` and ``value``."""
        raise NotImplementedError


class NotNull(Rule):
    """The value must not be null. All other rule types allow nulls."""

    def broken_by(self, df: DataFrame, load_table: TableLoader) -> DataFrame:
        return df.filter("value IS NULL")


class Unique(Rule):
    """The value must be unique. Every row with a duplicated value is a violation."""

    def broken_by(self, df: DataFrame, load_table: TableLoader) -> DataFrame:
        return flag_duplicate_keys(df, ["value"], "repeats", among=df).filter("repeats")


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """The value must be one of `values`."""

    values: Sequence[str]

    def broken_by(self, df: DataFrame, load_table: TableLoader) -> DataFrame:
        return df.filter(
            F.col("value").isNotNull() & ~F.col("value").isin(*self.values)
        )


@dataclass(frozen=True)
class Relationship(Rule):
    """A foreign key check: the value must exist in `parent_column` of the table `parent`."""

    parent: str
    parent_column: str

    def broken_by(self, df: DataFrame, load_table: TableLoader) -> DataFrame:
        parent_keys = (
            load_table(self.parent)
            .select(F.col(self.parent_column).alias("value"))
            .distinct()
        )
        return lookup(df.filter("value IS NOT NULL"), parent_keys, "value", "left_anti")


# The credit bureau's rating scale.
VALID_RATINGS = ("AAA", "AA", "A", "B", "C", "D", "IKKE RATET")

_BUREAU_TABLE_AND_KEY = ("bureau_companies", "bureau_key")
_CREDIT_TABLE_AND_KEY = ("credit_assessments", "contact_id")
_CONTRACTS_TABLE_AND_KEY = ("erp_contracts", "record_id")
RULES = (
    NotNull("orgnr_not_null", *_BUREAU_TABLE_AND_KEY, "orgnr"),
    NotNull("duns_not_null", *_BUREAU_TABLE_AND_KEY, "duns"),
    Unique("orgnr_unique", *_BUREAU_TABLE_AND_KEY, "orgnr"),
    AcceptedValues("rating_accepted", *_CREDIT_TABLE_AND_KEY, "rating", VALID_RATINGS),
    AcceptedValues("vat_accepted", *_CREDIT_TABLE_AND_KEY, "vat", ("ja", "nei")),
    Relationship(
        "contact_exists",
        *_CREDIT_TABLE_AND_KEY,
        "contact_id",
        "live_contacts",
        "contact_id",
    ),
    Relationship(
        "customer_exists",
        *_CONTRACTS_TABLE_AND_KEY,
        "kundenummer",
        "erp_customers",
        "kundenummer",
    ),
)


def find_violations(load_table: TableLoader, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per ``rule`` and violating row, with ``row_key`` and ``bad_value`` as strings."""

    def evaluate_rule(rule: Rule) -> DataFrame:
        df = load_table(rule.table).selectExpr(
            f"{rule.key} AS row_key", f"{rule.column} AS value"
        )
        violations = rule.broken_by(df, load_table)
        return violations.selectExpr(
            "string(row_key) AS row_key", "string(value) AS bad_value"
        )

    return union_tagged("rule", {rule.name: evaluate_rule(rule) for rule in rules})


def summarize_violations(violations: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each rule's violation count and a 'pass' or 'fail' verdict."""
    rule_names = values_to_dataframe(
        violations.sparkSession, "rule", [rule.name for rule in rules]
    )
    return rule_names.join(
        violations.groupBy("rule").count(), "rule", "left"
    ).selectExpr(
        "rule",
        "coalesce(count, 0) AS violations",
        "IF(count > 0, 'fail', 'pass') AS verdict",
    )


def constraint_checks(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return all rule violations, and write a pass/fail summary per rule as CSV."""
    hub = Hub(spark, input_dir, settings, reuse={rule.table for rule in rules})
    violations = hub.scratch.keep(find_violations(hub.table, rules))
    hub.store.report("constraints", summarize_violations(violations, rules))
    return violations
