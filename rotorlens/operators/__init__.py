"""Analyses implemented as DataFrame transformations.

`readings` are archive rows cleaned by `readings.clean_measurements`. The archive contains duplicates; each function
deduplicates its own input after filtering and projection, unless it is documented as counting duplicates.
"""
