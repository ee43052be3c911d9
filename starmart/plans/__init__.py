"""Warehouse definitions, loaders, reports and the jobs that run them."""
