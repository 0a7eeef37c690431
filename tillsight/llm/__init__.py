"""Preparing text corpora for training language models, one operator per module.

Functions of this package that run inside Spark tasks are sent along with the
job, so executors need numpy, pyarrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
