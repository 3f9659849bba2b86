"""Metrics and curves for scored DataFrames with a binary (0/1) `label` and a `probability`.

Every function groups by `by`: one or more non-null columns. Most take *score counts*, the
number of positives and negatives at each distinct score. Pre-aggregating collapses any number
of tied scores into one row, so only counts are shuffled.
"""
