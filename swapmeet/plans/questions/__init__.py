"""Common analytical queries, each using one of the building blocks of the standard reports.

They also serve as examples for writing new reports, covering exact decimal arithmetic, null
ordering, and joining aggregates back on potentially skewed keys.
"""
