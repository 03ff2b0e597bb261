"""Ship the Python helpers that run inside tasks with the task itself.

Workers may start from another directory without this package on their path, so the
modules used by pandas UDFs and ``mapInPandas`` are pickled by value instead of by
reference.
"""

from __future__ import annotations

import importlib

from pyspark import cloudpickle

WORKER_MODULES = (
    "pagemill.profiles",
    "pagemill.functions.charset",
    "pagemill.functions.html",
    "pagemill.functions.words",
    "pagemill.operators.extract",
    "pagemill.operators.similar",
)


def ship_worker_modules() -> None:
    for name in WORKER_MODULES:
        try:
            cloudpickle.register_pickle_by_value(importlib.import_module(name))
        except ValueError:
            pass
