"""Distributed operators not built into Spark: spatial joins, quantiles and graph searches."""
