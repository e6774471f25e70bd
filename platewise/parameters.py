"""Parsing of business parameter overrides, such as ``cutoff=2022-02-01`` or ``tariff.pizza_prices.Supreme=14``."""

import dataclasses
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date


def get_parameter_defaults(entry_point: Callable) -> dict[str, object]:
    """Return an entry point's configurable parameters and their defaults."""
    parameters = inspect.signature(entry_point).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default not in (param.empty, None)
    }


def parse_parameters(
    entry_point: Callable, overrides: Sequence[str]
) -> dict[str, object]:
    """Apply ``name=value`` overrides to the entry point's defaults. Raises ``ValueError`` for an invalid override."""
    values = get_parameter_defaults(entry_point)
    for override in overrides:
        try:
            path, raw_value = override.split("=", 1)
            name, _, subpath = path.partition(".")
            values[name] = _apply_override(values[name], subpath, raw_value)
        except (ArithmeticError, AttributeError, KeyError, TypeError, ValueError):
            raise ValueError(
                f"Cannot set {override}; the parameters are {get_parameter_defaults(entry_point)}"
            ) from None
    return values


def _apply_override(value: object, path: str, raw_value: str) -> object:
    """Return ``value`` with the field at ``path`` replaced by ``raw_value``, parsed as the field's existing type."""
    if isinstance(value, Mapping) and path:
        return {
            **value,
            path: _apply_override(next(iter(value.values())), "", raw_value),
        }
    if path or dataclasses.is_dataclass(value):
        name, _, subpath = path.partition(".")
        return dataclasses.replace(
            value, **{name: _apply_override(getattr(value, name), subpath, raw_value)}
        )
    if isinstance(value, bool):
        return {"true": True, "false": False}[raw_value.lower()]
    return (
        date.fromisoformat(raw_value)
        if isinstance(value, date)
        else type(value)(raw_value)
    )
