"""Dataset jobs: each takes a session and a folder of raw tables and returns a
DataFrame; DuckDB statements of the same results sit beside them."""
