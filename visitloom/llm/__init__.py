"""Prepare text corpora for language-model training: extract, filter, deduplicate, count and pack.

Document operators read the columns `doc_id` (an integer) and `text`. Per-document operators append columns to their
input. Operators that compare documents first apply `documents.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Serialize the array helpers with each task, so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
