"""Training data preparation for document corpora: filtering, deduplication, mixing and packing.

Every operator except whitening takes a DataFrame with an integer ``doc_id`` and a ``text`` column.
They handle edge cases consistently:

- Null text is treated as an empty string. Text is always read in full.
- Documents are ordered by ``doc_id``, nulls last. Rows with the same id rank equally.
- Each duplicate row gets its own result.
- Other columns are ignored. A column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
