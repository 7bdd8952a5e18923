"""Make task code importable on Python workers without installing the package.

Functions of a module registered here travel inside the task by value, so
pandas UDFs defined in the package run on workers that only have PySpark,
NumPy and pandas.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Pickle the module's functions by value when Spark ships them to tasks."""
    cloudpickle.register_pickle_by_value(module)
