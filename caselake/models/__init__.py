"""Models fitted on silver records.

All features are categorical codes, so many rows are identical. Each fit first counts the distinct combinations in a
single scan, then iterates over those weighted counts. This aggregation is lossless and grows far slower than the data.
"""
