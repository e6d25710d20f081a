"""DataFrame-to-DataFrame operators: mappings, filters, joins, aggregations and reports. None makes network calls."""
