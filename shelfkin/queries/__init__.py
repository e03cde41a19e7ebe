"""Ready-made queries. Each takes a session and a folder of input tables, and returns a DataFrame.

A query that runs a job or a stream gives it a fresh scratch folder and returns what it wrote there.
"""
