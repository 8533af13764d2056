"""Reusable DataFrame operators: dimensions, lookups, aggregates, ordering, dedupe and sketches."""
