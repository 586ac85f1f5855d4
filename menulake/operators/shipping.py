"""Make a module's functions travel with the tasks that call them.

Code that runs inside Python tasks (HTML parsing, CSV record splitting, tokenising) is
pickled by value, so executors need the libraries in requirements.txt but not an
installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
