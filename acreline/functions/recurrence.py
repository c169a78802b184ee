"""Simple recurrence rules implemented as date arithmetic on columns, so they scale to any number of rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor date for all rules. Earlier dates are never due.
SERIES_START = date(2025, 1, 1)


@dataclass(frozen=True)
class Recurrence:
    """A schedule that repeats every ``interval`` days, weeks or months.

    ``weekday`` starts at 0 for Monday. In a monthly rule, ``nth`` selects the nth such weekday of the month, counting
    from the end if negative. Without ``weekday``, the rule uses the start date's weekday or day of the month.
    """

    frequency: str
    interval: int = 1
    weekday: int | None = None
    nth: int | None = None

    def __post_init__(self) -> None:
        if self.frequency not in ("daily", "weekly", "monthly"):
            raise ValueError(
                f"frequency must be daily, weekly or monthly, not {self.frequency!r}"
            )
        if self.interval < 1:
            raise ValueError(f"interval must be at least 1, not {self.interval}")
        if self.nth is not None and (
            self.nth == 0 or self.weekday is None or self.frequency != "monthly"
        ):
            raise ValueError("nth needs a monthly rule with a weekday, and cannot be 0")

    def occurs_on(self, day: Column, start: date = SERIES_START) -> Column:
        elapsed_days = F.datediff(day, F.lit(start))
        if self.frequency == "daily":
            period, matches_start = elapsed_days, F.lit(True)
        elif self.frequency == "weekly":
            period = F.floor((elapsed_days + start.weekday()) / 7)
            matches_start = F.weekday(day) == start.weekday()
        else:
            period = (F.year(day) - start.year) * 12 + F.month(day) - start.month
            matches_start = F.dayofmonth(day) == start.day
        matches_day = (
            matches_start if self.weekday is None else self._is_chosen_weekday(day)
        )
        return (elapsed_days >= 0) & (period % self.interval == 0) & matches_day

    def _is_chosen_weekday(self, day: Column) -> Column:
        matches_weekday = F.weekday(day) == self.weekday
        if self.nth is None:
            return matches_weekday
        day_offset = (
            F.dayofmonth(day) - 1 if self.nth > 0 else F.datediff(F.last_day(day), day)
        )
        return matches_weekday & (F.floor(day_offset / 7) + 1 == abs(self.nth))


# Common rules, matched by exact string. The fetch log audit uses only these rules.
RULES = {
    "FREQ=DAILY": Recurrence("daily"),
    "FREQ=WEEKLY;INTERVAL=2": Recurrence("weekly", interval=2),
    "FREQ=MONTHLY;BYDAY=1MO": Recurrence("monthly", weekday=0, nth=1),
}


def is_due(
    rule: Column, day: Column, rules: Mapping[str, Recurrence] = RULES
) -> Column:
    """Check whether the rule has an occurrence on the given day. Return false for rules not in ``rules``."""
    cases = [
        F.when(rule == rule_text, recurrence.occurs_on(day))
        for rule_text, recurrence in rules.items()
    ]
    return F.coalesce(*cases, F.lit(False))
