"""Text corpus preprocessing for language models: filtering, deduplication, redaction and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators follow these conventions:

* Null text is treated as an empty string, and empty input produces empty output.
* Extra columns are ignored, regardless of their names.
* Row-level operators return one row per input row, including duplicates.
* Cross-document operators deduplicate their input by ``doc_id``; see ``frames.deduplicate_by_id``.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
