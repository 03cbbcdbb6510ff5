"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators share these conventions:

* A document table has an integer ``doc_id`` and a string ``text``. Both are nullable, and duplicate rows are allowed.
* A word is a sequence of characters other than space and U+0009 to U+000D. A null text has no words.
* An operator that passes through its input columns preserves all of them regardless of name, except that a column
  it adds overwrites an existing one with the same name.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
