"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Operators read only their documented columns, so other columns can have any name. Null text is
treated as an empty string. Operators whose output is keyed by an id drop rows with a null id.
"""

import sys

from pyspark import cloudpickle

from plumbline.functions import columns

# Pickle task code by value so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(columns)
