"""Operators that prepare a text corpus for language-model training. See README.md in this directory for details.

Documents have an integer ``doc_id`` and a ``text``. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
