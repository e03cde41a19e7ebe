"""Reports on the data, the models and the traffic they serve."""
