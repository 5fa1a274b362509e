"""Reusable DataFrame operators: cleaning, joins, ranking, medians, periods, co-occurrence and graphs."""
