"""Text corpus preparation for language model training: filtering, scoring, deduplication, packing and sharding.

Unless documented otherwise, all operators follow these conventions:

* Documents are rows with a bigint ``doc_id`` and a string ``text``. Null text is treated as an empty string, and
  text is never truncated, regardless of length.
* An operator that adds columns returns every input row exactly once, including duplicate rows and null IDs. Other
  columns pass through unchanged, except that an added column replaces an input column of the same name.
* Empty input produces an empty result with the usual schema.
* Results do not depend on input partitioning or row order.
"""

from loadwright.storage.task_files import register_pickle_by_value

register_pickle_by_value(__name__)
