"""Reports on the purchase feed, which arrives as comma-delimited text lines.

`transactions` refers to the output of `reports.parse_transactions`. Lines are not deduplicated.
"""
