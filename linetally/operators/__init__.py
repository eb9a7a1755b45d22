"""Table-level operators: counting, keyed reduction, ordering, joins, sketches."""
