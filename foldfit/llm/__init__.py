"""Operators that prepare text corpora for training language models.

A document is a row with an integer ``doc_id`` and a ``text``. Reports contain only their documented
columns, so other input columns never cause name collisions. Filters preserve the input columns,
regardless of their names. Empty input produces an empty result with the usual schema.

Nothing else in ``foldfit`` depends on this subpackage.
"""
