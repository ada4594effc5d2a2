"""Whole jobs and reports.  Each `run_*` function takes (spark, data_dir),
reads the input tables of that folder and returns the result DataFrame;
the other functions take DataFrames so they compose and test in isolation."""
