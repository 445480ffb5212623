"""Analyses implemented as DataFrame transformations.

Unless documented otherwise, a function's ``transactions`` argument is the output of
:func:`tillwatch.operators.cleaning.clean`.
"""
