"""Training corpus preparation: filtering, deduplication, decontamination, packing, sharding and archiving.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they return every input row with
their output columns added; input columns with the same names are replaced, and all others pass through.
Operators that compare documents scan their input more than once, so materialize it first to avoid recomputation.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
