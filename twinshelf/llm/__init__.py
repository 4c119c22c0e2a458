"""Prepare text corpora for language-model training: filtering, deduplication, mixing, tokenization and sharding.

Documents have a ``doc_id`` (bigint) and a ``text``; embeddings have a ``vec_id`` (bigint) and an ``embedding``.
Nothing else in the library imports this package. Its code is pickled by value with the tasks that use it, so it does
not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
