"""neardup: near-duplicate detection for large text collections on Apache Spark.

Documents are cut into word shingles, summarized by MinHash signatures, paired
through banded locality-sensitive hashing (or exhaustively, by lossless
banding), matched above a similarity threshold and grouped; exact shingle
Jaccard similarity checks the groups.  Every step is a DataFrame operation.
"""

from pyspark import cloudpickle as _cloudpickle

# Functions of this package run inside Spark tasks (UDFs, per-group state
# functions); pickling them by value means executors need no installed copy.
_cloudpickle.register_pickle_by_value(__import__(__name__))
