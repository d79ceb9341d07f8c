"""Reusable DataFrame operators: profiling, cleaning, constraints, ordering, upserts."""
