"""Relational operators: cleaning, data-quality checks and KPI derivations."""
