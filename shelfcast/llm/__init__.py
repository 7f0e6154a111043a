"""Prepare text corpora for language-model training: filter, deduplicate, mix and tokenize.

Operators take and return DataFrames. `jobs` applies them to the tables in an input directory.
"""

from shelfcast.functions.arrow import register_pickle_by_value

register_pickle_by_value(__name__)
