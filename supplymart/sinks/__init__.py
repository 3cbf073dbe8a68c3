"""Sinks: stored catalog tables, published datasets and JDBC databases."""
