"""Registry of all predefined analyses, keyed by name."""

import inspect

from foldfit.queries import (
    csv_input,
    exploration,
    features,
    holdout_jobs,
    models,
    selection,
    streams,
    upkeep,
    validation,
)

_QUERY_MODULES = (
    holdout_jobs,
    csv_input,
    exploration,
    features,
    models,
    validation,
    selection,
    upkeep,
    streams,
)

ANALYSES = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
