"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a plain directory of ``<table>.parquet`` tables and is never modified. Queries whose job writes output
use a new directory under ``spark.checkpoint.dir``; call the job directly to set the output path and parameters.

Most modules have a ``_sql`` counterpart with equivalent DuckDB SQL, which the tests compare results against.
"""

from datetime import datetime

# Fixed timestamps keep query results deterministic for the same input tables.
FEATURES_AS_OF = datetime(2026, 3, 31, 12)
LOADED_AT = datetime(2026, 4, 3)
REFRESH_AS_OF = datetime(2026, 4, 3, 12)
