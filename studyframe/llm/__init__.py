"""Operators that prepare a text corpus for training language models.

Filtering: ``quality_classifier``, ``quality_rules``, ``toxicity``, ``language_id``, ``near_duplicates``.
Tokenization: ``bpe``, ``token_counts``, ``packing``. Layout and search: ``sharding``, ``neighbours``.
``queries`` applies each of them to the tables of a data folder.

Nothing else in the library depends on this package.
"""

from studyframe.session import pickle_module_by_value

pickle_module_by_value(__name__)
