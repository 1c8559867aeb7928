"""Row-level helpers. None requires a shuffle, so all also work on streaming DataFrames."""
