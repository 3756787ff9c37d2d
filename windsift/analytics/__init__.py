"""Reports on wind, output, power curves and curtailment."""
