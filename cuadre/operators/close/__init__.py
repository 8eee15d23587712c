"""The month-end close for all countries.

A close covers one store and month, read from a single download. Costs are positive and missing amounts default to 0.
"""
