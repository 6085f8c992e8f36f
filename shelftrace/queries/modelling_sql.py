"""DuckDB SQL equivalent of the feature correlation query. Fitted models have no SQL equivalent."""

from itertools import combinations

from shelftrace.queries.common_sql import features
from shelftrace.queries.modelling import CORRELATED_FEATURES

FEATURE_CORRELATIONS = f"WITH features AS MATERIALIZED {features()}" + " UNION ALL ".join(
    f"""
SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, count(*) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM (SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_rank,
          rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_rank
      FROM (SELECT {column_a} AS x, {column_b} AS y FROM features) WHERE x IS NOT NULL AND y IS NOT NULL)"""
    for column_a, column_b in combinations(CORRELATED_FEATURES, 2)
)
