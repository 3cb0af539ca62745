"""Preparation of text corpora and embeddings for training language models.

The functions that run inside Spark tasks travel to the executors with the task, so
these modules need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
