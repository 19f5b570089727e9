"""Serialization of Python code that runs inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def shipped(function: Callable) -> Callable:
    """Register the module of ``function`` to be pickled by value, so executors do not need this package installed.

    The function may reference other names in its own module, but nothing from the package's other modules.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
