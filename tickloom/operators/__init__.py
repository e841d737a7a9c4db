"""DataFrame operators for panel data.

All operators treat null, NaN and infinite values as missing, and use null for missing values in the
columns they compute.
"""
