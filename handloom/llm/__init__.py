"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``jobs`` holds
the thin functions of (spark, folder) that run them over whole tables.
"""
