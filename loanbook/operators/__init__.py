"""DataFrame transformations.

A ``loans`` argument is either the fact table or the output of ``classify_loans``.
"""
