"""The analyses, as functions from cleaned DataFrames to DataFrames."""
