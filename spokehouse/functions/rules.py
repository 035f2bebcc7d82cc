"""Build column expressions from named rules and label aliases.

A rule is a SQL condition. A rule that evaluates to null does not match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

Rules = Mapping[str, str]
LabelAliases = Mapping[str, Sequence[str]]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def first_matching_rule(rules: Rules, default: str) -> Column:
    """Return the name of the first matching rule, or ``default`` if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN {_sql_string_literal(name)}"
        for name, condition in rules.items()
    )
    return expr(f"CASE {branches} ELSE {_sql_string_literal(default)} END")


def all_matching_rules(rules: Rules) -> Column:
    """Return the names of all matching rules, in definition order."""
    name_arrays = ", ".join(
        f"if({condition}, array({_sql_string_literal(name)}), array())"
        for name, condition in rules.items()
    )
    return expr(f"concat({name_arrays})")


def any_rule_matches(rules: Rules) -> Column:
    """Return whether at least one rule matches. The result is never null."""
    return expr(
        "("
        + " OR ".join(f"({condition})" for condition in rules.values())
        + ") IS TRUE"
    )


def flags(rules: Rules) -> dict[str, Column]:
    """Build one 0/1 flag column per rule, for use with ``withColumns``."""
    return {name: expr(f"if({condition}, 1, 0)") for name, condition in rules.items()}


def standardize(column: str, aliases: LabelAliases, default: str) -> Column:
    """Map each value to its canonical label, ignoring case. Unmatched values map to ``default``."""
    rules = {
        label: f"lower({column}) IN ({', '.join(map(_sql_string_literal, values))})"
        for label, values in aliases.items()
    }
    return first_matching_rule(rules, default)
