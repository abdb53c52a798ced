"""Composed jobs: the analytics models, reports, loads, history and checks."""
