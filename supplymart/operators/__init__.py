"""Reusable DataFrame operators: cleaning, dimension joins, totals and checks."""
