"""Reports on case records. Each takes bronze or silver rows and returns a DataFrame.

All reports follow the same pattern: pre-aggregate to row counts over the few code columns needed, then compute
windows, ranks and ratios on those counts. This makes them robust to data skew: a state or case with a third of
all rows costs no more than any other.
"""
