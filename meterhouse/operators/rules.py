"""Numbered row-level validation rules, evaluated as plain column expressions."""

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, getbit, lit, when

PASSED = 0


@dataclass(frozen=True, eq=False)
class Rule:
    """A condition that a row must meet. A null condition fails. Rule numbers range from 1 to 62."""

    number: int
    name: str
    condition: Column

    def fails(self) -> Column:
        """Return a non-null boolean that is true where the condition is false or null."""
        return ~self.condition.eqNullSafe(True)


class RuleSet:
    """A collection of rules ordered by rule number."""

    def __init__(self, rules: Iterable[Rule]):
        self._rules = {
            rule.number: rule
            for rule in sorted(rules, key=operator.attrgetter("number"))
        }

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules.values())

    def __getitem__(self, number: int) -> Rule:
        return self._rules[number]

    @property
    def numbers(self) -> list[int]:
        return [int(number) for number in self._rules]

    def without(self, *numbers: int) -> "RuleSet":
        """Return a new rule set excluding the given rule numbers."""
        return RuleSet(rule for rule in self if rule.number not in numbers)

    def passes(self) -> Column:
        """Return a filter for rows that pass every rule, in a form that supports predicate pushdown."""
        return reduce(operator.and_, (rule.condition for rule in self))

    def first_failure(self) -> Column:
        """Return the lowest rule number that a row fails, or ``PASSED``."""
        return coalesce(
            *(when(rule.fails(), int(rule.number)) for rule in self), lit(PASSED)
        )

    def failure_mask(self) -> Column:
        """Return a bitmask with bit ``n`` set when the row fails rule ``n``. Rules are evaluated independently."""
        bits = (
            when(rule.fails(), 1 << rule.number).otherwise(0).cast("bigint")
            for rule in self
        )
        return reduce(operator.add, bits)

    def numbers_in(self, mask: Column) -> Column:
        """Decode a ``failure_mask`` into an ascending array of rule numbers."""
        return F.filter(lit(self.numbers), lambda number: getbit(mask, number) == 1)
