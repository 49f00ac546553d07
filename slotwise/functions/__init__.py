"""Column expressions: cell parsing, calendar arithmetic, rounding, attainment and display labels."""
