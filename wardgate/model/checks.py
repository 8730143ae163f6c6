"""Row-level check constraints.

As in SQL, a check is violated only when its condition is false. A null operand makes the condition
unknown, and the row passes.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, rtrim

from wardgate.functions.flags import flag_sum
from wardgate.functions.text import normalise_text, text_length


@dataclass(frozen=True)
class Check(ABC):
    """A named check constraint on one or more columns of a table."""

    rule: str
    columns: tuple[str, ...]

    @abstractmethod
    def condition(self, values: list[Column], clock: datetime) -> Column:
        """Return a nullable boolean expression over ``values``, given in the order of ``columns``."""

    def outcome(self, clock: datetime) -> Column:
        """Return the condition applied to the columns named in ``columns``."""
        return self.condition([col(name) for name in self.columns], clock)


class MultiColumnCheck(Check):
    """Base class for multi-column checks, which updates to different columns can violate in combination."""

    @abstractmethod
    def holds(self) -> Callable[..., bool]:
        """Return the condition as a self-contained Python predicate over non-null column values."""


class ExactlyOne(MultiColumnCheck):
    """Check that exactly one of the flags is set."""

    def condition(self, values: list[Column], clock: datetime) -> Column:
        return flag_sum(values) == 1

    def holds(self) -> Callable[..., bool]:
        return lambda *flags: sum(flags) == 1


class AtMostOne(MultiColumnCheck):
    """Check that at most one of the flags is set."""

    def condition(self, values: list[Column], clock: datetime) -> Column:
        return flag_sum(values) <= 1

    def holds(self) -> Callable[..., bool]:
        return lambda *flags: sum(flags) <= 1


@dataclass(frozen=True)
class Like(Check):
    """Check that a string matches a SQL LIKE pattern."""

    pattern: str

    def condition(self, values: list[Column], clock: datetime) -> Column:
        return values[0].like(self.pattern)


@dataclass(frozen=True)
class InSet(Check):
    """Check that a string is one of the allowed values, ignoring trailing spaces and, by default, case."""

    allowed: tuple[str, ...]
    case_sensitive: bool = False

    def condition(self, values: list[Column], clock: datetime) -> Column:
        if self.case_sensitive:
            return rtrim(values[0]).isin(*self.allowed)
        return normalise_text(values[0]).isin([value.lower() for value in self.allowed])


class BeforeNow(Check):
    """Check that a date, taken at the start of the day, is before the reference time ``clock``."""

    def condition(self, values: list[Column], clock: datetime) -> Column:
        # Compare as dates to allow predicate pushdown to the file scan.
        return values[0] <= lit((clock - timedelta(microseconds=1)).date())


class ColumnOrder(MultiColumnCheck):
    """Check that the second column is strictly greater than the first."""

    def condition(self, values: list[Column], clock: datetime) -> Column:
        earlier, later = values
        return later > earlier

    def holds(self) -> Callable[..., bool]:
        return lambda earlier, later: later > earlier


class Positive(Check):
    """Check that a number is greater than zero."""

    def condition(self, values: list[Column], clock: datetime) -> Column:
        return values[0] > 0


@dataclass(frozen=True)
class LengthOrNull(Check):
    """Check that a string is null or has exactly ``length`` characters, excluding trailing spaces."""

    length: int

    def condition(self, values: list[Column], clock: datetime) -> Column:
        return values[0].isNull() | (text_length(values[0]) == self.length)


@dataclass(frozen=True)
class Between(Check):
    """Check that a number is between ``low`` and ``high``, inclusive."""

    low: int
    high: int

    def condition(self, values: list[Column], clock: datetime) -> Column:
        return values[0].between(self.low, self.high)
