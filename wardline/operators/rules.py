"""Declarative cleaning rules, so one definition drives both a correction and its audit count."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FLAG_PREFIX = "_hit_"


@dataclass(frozen=True)
class Rule:
    """A rule that sets columns to the SQL expressions in `assign` where `when` is true."""

    counter: str
    when: str
    assign: Mapping[str, str]


# A pass either derives columns or applies rules. Its expressions all read the pass's input values.
Pass = Mapping[str, Column] | Sequence[Rule]
# A step is an ordered sequence of passes over one group of columns.
Step = Sequence[Pass]


def null_where(counter: str, column: str, condition: str) -> Rule:
    return Rule(counter, condition, {column: "NULL"})


def null_outside(counter: str, column: str, lower: float, upper: float) -> Rule:
    """Build a rule that nulls values outside an inclusive range."""
    return null_where(counter, column, f"{column} < {lower} OR {column} > {upper}")


def apply_steps(df: DataFrame, *steps: Step, audit: bool = False) -> DataFrame:
    """Apply independent steps, which must not read each other's columns.

    The nth passes of all steps share one projection, which keeps the query plan small for wide
    tables. Rules that assign to a column missing from `df` are skipped. With `audit`, each rule
    also adds a boolean column flagging the rows it matched; see `audit_flags`.
    """
    for passes in zip_longest(*steps, fillvalue=()):
        updates: dict[str, Column] = {}
        for step_pass in passes:
            updates |= (
                step_pass
                if isinstance(step_pass, Mapping)
                else _compile_rules(df, step_pass, audit)
            )
        df = df.withColumns(updates)
    return df


def audit_flags(audited_df: DataFrame) -> dict[str, str]:
    """Map each counter to the name of its audit flag column."""
    return {
        name.removeprefix(_FLAG_PREFIX): name
        for name in audited_df.columns
        if name.startswith(_FLAG_PREFIX)
    }


def _compile_rules(
    df: DataFrame, rules: Sequence[Rule], audit: bool
) -> dict[str, Column]:
    updates: dict[str, str] = {}
    for rule in rules:
        if not set(rule.assign).issubset(df.columns):
            continue
        for column, value in rule.assign.items():
            updates[column] = f"IF({rule.when}, {value}, {updates.get(column, column)})"
        if audit:
            updates[_FLAG_PREFIX + rule.counter] = f"({rule.when}) IS TRUE"
    return {name: F.expr(sql) for name, sql in updates.items()}
