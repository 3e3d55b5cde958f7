"""Schema-agnostic DataFrame operators.

Columns, levels and thresholds are parameters. Most operators take ``by``, the grouping
columns that identify a sample (such as a survey wave), and process all samples in the same job.
"""
