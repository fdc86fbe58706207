"""Operators that prepare text corpora for language-model training.

Each module holds one operator: DataFrames in, DataFrames out. Text work runs in Arrow
batches inside Spark tasks; Spark partitions, shuffles and joins everything else.
"""

from lakeops.session import ship_by_value

ship_by_value(__name__)
