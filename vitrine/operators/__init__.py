"""Reusable DataFrame operators that the product plans are built from."""

from vitrine.operators.dedupe import first_per_key
from vitrine.operators.rules import broken_rules, rule_violations

__all__ = ["first_per_key", "broken_rules", "rule_violations"]
