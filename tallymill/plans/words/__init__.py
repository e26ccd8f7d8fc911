"""Word counts over text.

`lines` is any DataFrame with a `line` column. Lines are tokenized on single spaces, keeping empty
tokens. Case, punctuation and Unicode form are not normalized.
"""
