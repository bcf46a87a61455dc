"""Reusable DataFrame operators: ranks and quantiles, tests, resampling, reshaping."""
