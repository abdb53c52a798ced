"""Reusable DataFrame operators: dedupe, upsert, type-2 history, checks, statistics."""
