"""Cumulative dimensions, SCD Type 2 history and reduced fact tables on Apache Spark."""
