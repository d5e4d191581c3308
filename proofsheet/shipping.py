"""Ship executor-side Python code with the job itself.

Functions that run inside ``mapInPandas`` are pickled on the driver and
loaded by Python workers. Registering their module for pickling by value
sends the code along, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the named module's functions by value when Spark ships them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
