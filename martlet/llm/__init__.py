"""Preparing text, vectors and web pages for language-model training.

One module per operator. Each takes DataFrames and returns DataFrames; a small
``*_job(spark, data_dir)`` function beside it applies the operator to a folder of
Parquet tables (``documents``, ``embeddings``, ``pages``, ``benchmark``,
``labels``) with the settings used in production.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors needn't have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
