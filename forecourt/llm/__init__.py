"""Text corpus preprocessing for language-model training.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They all
handle edge cases as follows, and each documents any additional rules:

- A null text has no bytes, words or lines. Text is never truncated before it is evaluated.
- When the earliest document is kept, documents are ordered by ascending id with nulls last.
- Ids need not be unique. Each row is evaluated on its own text; identical rows get the same result.
- Other columns may have any name. They are either ignored or passed through, and an output column
  replaces an input column of the same name.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship code with tasks, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
