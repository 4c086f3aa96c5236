"""Order analytics on Spark: from CSV exports to ranked and segmented customers."""
