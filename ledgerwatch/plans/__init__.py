"""Plans: the warehouse built from the inputs, the daily job, and the query catalog."""
