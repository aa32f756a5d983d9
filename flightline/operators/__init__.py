"""DataFrame operators: cleaning, joins, quality checks, rotations, graphs, sketches, models."""
