"""End-to-end jobs, one module per kind of input.

Each job is a function from DataFrames to a DataFrame, plus ``run_*``
functions where a job also writes its result or keeps state.
"""
