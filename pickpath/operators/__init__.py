"""DataFrame operators: filters, joins, aggregations, windows and documents."""
