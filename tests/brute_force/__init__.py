"""Plain-Python, row-by-row reference implementations of the jobs that have no SQL definition.

Each function takes a `LandingData` and returns the expected rows for the job of the same name.
"""
