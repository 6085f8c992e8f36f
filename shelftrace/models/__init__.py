"""Statistics and models built on the feature table and the daily sales series."""
