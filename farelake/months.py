"""Helpers for calendar months, the unit of publishing, loading and partitioning."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from farelake.runtime.frames import collect_bounded
from farelake.schemas import STORED_MONTH

# Upper bound on the number of months in years 1 to 9999.
MAX_MONTHS = 120_000


class Month(NamedTuple):
    """A year and month number. Requested months may be out of range; see `is_valid`."""

    year: int
    month: int

    @property
    def is_valid(self) -> bool:
        return 1 <= self.month <= 12

    @property
    def partition(self) -> str:
        """The relative partition path in a table partitioned by stored month."""
        return f"data_year={self.year}/data_month={self.month}"

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02d}"

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a month in YYYY-MM format."""
        first_day = datetime.strptime(text, "%Y-%m")
        return cls(first_day.year, first_day.month)


def distinct_months(
    df: DataFrame, columns: Sequence[str] = STORED_MONTH
) -> list[Month]:
    """Return the distinct months in the year and month `columns` of `df`, in calendar order."""
    rows = collect_bounded(df.select(*columns).distinct(), MAX_MONTHS)
    return sorted(Month(*row) for row in rows)


def files_by_month(df: DataFrame) -> dict[Month, list[str]]:
    """Return the sorted data file names in each monthly partition of a stored table."""
    files = defaultdict(list)
    for path in sorted(df.inputFiles()):
        if match := re.search(r"/data_year=(-?\d+)/data_month=(\d+)/([^/]+)$", path):
            files[Month(int(match[1]), int(match[2]))].append(match[3])
    return dict(files)


def stored_month_filter(months: Iterable[Month]) -> Column:
    """Build a predicate for rows stored in `months` that supports partition pruning."""
    months_by_year = defaultdict(list)
    for year, month in sorted(months):
        months_by_year[year].append(f"{month:d}")
    predicates = [
        f"(data_year = {year:d} AND data_month IN ({', '.join(month_numbers)}))"
        for year, month_numbers in months_by_year.items()
    ]
    return expr(" OR ".join(predicates) or "false")
