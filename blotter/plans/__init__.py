"""Reports over the incidents table and its lookups.

Each report is a function of DataFrames that returns a DataFrame; sinks and
paths are left to the caller (see ``blotter.catalog``).
"""
