"""DataFrame operators of the lakehouse: loads, keys, dimensions, facts,
quality rules, nested flattening, enrichment and merges."""
