"""Ship the few modules that run inside tasks to the executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(*module_names: str) -> None:
    """Serialise these modules' code with each task, so executors don't need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
