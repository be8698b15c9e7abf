"""Warehouse-wide jobs: load the raw layer, build the models and run their data quality checks."""
