"""Multi-stage batch jobs that take DataFrames and write to the given output paths."""
