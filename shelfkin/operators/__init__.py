"""Core recommender logic, implemented as DataFrame transformations."""
