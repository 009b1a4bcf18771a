"""Statistical models of demand, stock and machine faults."""
