"""Postal code records.

`lines` holds CSV files as rows of `file_name`, `line_no` and `line`. Line 1 of each file is the header.
"""
