"""Named queries. Each takes a session and a folder of input tables, and returns a DataFrame.

Inputs are never modified. Queries that run a job write to isolated stores in the shared
checkpoint folder and read their results back from those stores.
"""
