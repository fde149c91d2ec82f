"""Dataset-agnostic transformations from DataFrames to DataFrames or models."""
