"""Registry of plans by name, built from the public functions of this package's modules."""

import inspect

from pixelmill.plans import (
    features,
    images,
    labels,
    lines,
    metrics,
    preparation,
    records,
    scoring,
    splits,
    training,
)

PLANS = {
    name: function
    for module in (
        features,
        images,
        labels,
        lines,
        metrics,
        preparation,
        records,
        scoring,
        splits,
        training,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe_plans() -> str:
    """Return one line per plan with its name and docstring summary."""
    return "\n".join(
        f"{name}: {plan.__doc__.splitlines()[0].replace('``', '')}"
        for name, plan in PLANS.items()
    )
