"""Property graphs, embeddings and relational tables, queried together on Spark."""

import sys

from pyspark import cloudpickle

from semgraph.model import Graph, Store
from semgraph.session import build_session, local_session

__all__ = ["Graph", "Store", "build_session", "local_session"]

# Serialise Arrow kernels with their tasks so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
