"""Batch jobs that write their results to named subdirectories of an output directory.

Every job can be rerun, even after an interruption, without losing or duplicating rows.
"""
