"""Table operators: parsing, filters, labels, matches, aggregations, dedup, listing joins, event time."""
