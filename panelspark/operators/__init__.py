"""Reusable DataFrame operators: filters, aggregates, joins and estimators."""
