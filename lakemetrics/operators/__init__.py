"""Reusable DataFrame operators: ranking, change capture, joins, gates, sketches."""
