"""Ship the Python that runs inside tasks with the tasks themselves.

Functions handed to ``applyInPandas``, ``applyInPandasWithState`` or a pandas UDF
are normally pickled by reference, so every executor would need this package
installed. Modules registered here are pickled by value instead: the function
and the helpers it calls travel with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
