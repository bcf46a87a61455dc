"""Product jobs: each module turns input tables into one family of reports."""
