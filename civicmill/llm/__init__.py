"""Prepare text as training data for language models: filtering, scoring, deduplication, mixing and encoding.

Operators take DataFrames. Documents have ``doc_id`` and ``text`` columns; pages have ``url`` and ``html``.
Unless an operator says otherwise, a *word* is a run of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
