"""DataFrame-to-DataFrame operators: filters, joins, aggregates, validation, series and sketches."""
