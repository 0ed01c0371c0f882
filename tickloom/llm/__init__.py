"""Prepare text for training language models: scan, filter, deduplicate, mix, format and pack it.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
``jobs`` applies each of them to a directory of tables. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
