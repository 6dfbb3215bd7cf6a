"""Operators that turn raw web text into language-model training data: URL and secret
filters, quality rules, near-duplicate and line de-duplication, benchmark
decontamination, language identification, source mixing, WARC archives and sharding."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks are sent along with them: executors needn't have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
