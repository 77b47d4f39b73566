"""Release metadata. A release is a numbered monthly delivery of feed files."""

import datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit


class Release(NamedTuple):
    """A release number and date. The date is None if not in the calendar; both are None before the first load."""

    number: int | None
    date: datetime.date | None

    @property
    def number_column(self) -> Column:
        """The release number as a literal column named ``release_num``."""
        return lit(self.number).cast("bigint").alias("release_num")

    @property
    def date_column(self) -> Column:
        """The release date as a literal column."""
        return lit(self.date and self.date.isoformat()).cast("date")
