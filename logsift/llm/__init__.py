"""Training-data preparation on Spark: quality, language, deduplication, mixing, tokens, archives."""
