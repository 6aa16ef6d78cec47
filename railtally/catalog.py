"""Registry of jobs by name. A job is a public function whose first two parameters are `spark` and `data_dir`."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from railtally import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs(package: ModuleType) -> Iterator[tuple[str, Job]]:
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                yield name, function


JOBS: dict[str, Job] = dict(
    sorted([*_discover_jobs(plans), *_discover_jobs(streaming)])
)
