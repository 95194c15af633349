"""Looks up a job function by its query name across the job modules."""

from mapsheets.plans import annotations, atlases, files, grids, national, steps, upsert
from mapsheets.streaming import incremental

MODULES = (grids, steps, annotations, atlases, files, national, upsert, incremental)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
