"""DataFrame-to-DataFrame jobs of the warehouse, one module per layer or concern."""
