"""Reports on confirmed infections by place and source.

`cases` is the output of `reports.clean_cases`. Reports are not deduplicated, strings are compared
exactly, and both null and the placeholder `-` are treated as ordinary place values.
"""
