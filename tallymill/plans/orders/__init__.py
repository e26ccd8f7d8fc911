"""Sales and shipping reports over the order extract.

`orders` is the output of `dimensions.parse_orders`; reports that use no timestamps also accept the
raw extract. Rows are not deduplicated, strings are compared exactly, and nulls form their own group.
"""
