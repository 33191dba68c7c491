"""DataFrame-to-DataFrame operators: cleansing, joins, dimensions, facts and quality checks."""
