"""Text corpus preprocessing for language-model training.

Operators take and return DataFrames. Documents require ``doc_id`` and ``text`` columns; pages
require ``page_id``, ``url`` and ``html``. Nothing else in the library depends on this package.
"""
