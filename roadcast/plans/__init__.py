"""Predefined queries: each takes `(spark, data_dir)`, reads that archive and returns a DataFrame.

The archive is never modified. A query that runs a write job points it at a new directory under
`spark.checkpoint.dir` and returns the job's output.

Each module has a companion `*_sql` module with equivalent DuckDB SQL. The tests compare the results
of the two.
"""

from datetime import datetime, timezone

# Default timestamps for the archive. AS_OF is the minute at which training and forecasting run.
# TEST_FROM is the start of the last evening, which is held out when training on the full history.
AS_OF = datetime(2025, 3, 13, 0, 20, tzinfo=timezone.utc)
TEST_FROM = datetime(2025, 3, 12, 22, 0, tzinfo=timezone.utc)
