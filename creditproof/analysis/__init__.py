"""Validation checks and back-tests, implemented as DataFrame transformations that write no output.

They expect the standard column names, count every input row, compare labels without normalization, and
treat NaN and infinity as missing. Undefined results are null, and values are not rounded.
"""
