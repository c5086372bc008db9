"""Reusable DataFrame operators: similarity, skew handling, graph search, validation,
relational helpers, model fitting and user functions."""
