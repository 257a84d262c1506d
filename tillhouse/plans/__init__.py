"""Plans: the warehouse model, its rebuild and the query entry points."""
