"""Operators that turn a crawl into training data for language models.

A document table has a BIGINT `doc_id` and a STRING `text`; some operators also read `lang` or
`source`. Nothing else in the library depends on this package.
"""
