"""Exact nearest-neighbor search over sparse vectors, with bounded task sizes."""
