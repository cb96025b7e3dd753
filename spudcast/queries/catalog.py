"""Registry of all public query functions, keyed by name."""

import inspect

from spudcast.queries import (
    advisor,
    audits,
    deliveries,
    evaluation,
    preprocessing,
    streams,
    study,
    training,
)

QUERIES = {
    name: function
    for module in (
        preprocessing,
        deliveries,
        audits,
        study,
        training,
        evaluation,
        advisor,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
