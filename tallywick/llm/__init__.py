"""Operators that prepare text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``
and any further columns); :mod:`tallywick.llm.jobs` applies them to a folder of
stored tables.  Functions that run in Python workers travel by value, so the
package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
