"""pitchbook: Spark jobs for a club that rents football pitches.

Players book places in matches, post media, like, message and befriend each
other, and buy kit in the club shop.  This package turns those raw tables into
reports (schedules priced by time of day, rosters, activity and companion
rankings, calendars), maintenance jobs (archiving, cascades, backfills, type
migrations, retention), data-quality checks, and batch and streaming write
paths for sign-ups.

Every job is a function of a ``SparkSession`` and the folder that holds the
table snapshot, returning a lazy ``DataFrame``; the heavy lifting is left to
Catalyst and the shuffle.
"""

from pitchbook.sources.tables import DEFAULT_AS_OF, read_table

__all__ = ["DEFAULT_AS_OF", "read_table"]
