"""Reports: DataFrame transformations whose parameters can be inspected and overridden."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass, fields, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

type Plan = Callable[..., DataFrame]


@dataclass(frozen=True)
class Report:
    """A DataFrame transformation, ``plan``, parameterised by its arguments that have defaults."""

    plan: Plan

    @property
    def parameters(self) -> dict[str, object]:
        """The parameters that :meth:`with_parameters` can override, with their current values."""
        params = inspect.signature(self.plan).parameters.values()
        return {
            param.name: param.default
            for param in params
            if param.default is not param.empty
        }

    @property
    def identity(self) -> str:
        """An identifier built from the report's class name, step names and parameters."""
        steps = (getattr(self, field.name) for field in fields(self) if field.compare)
        step_names = [_get_step_name(step) for step in steps if callable(step)]
        formatted_params = [
            f"{name}={value!r}" for name, value in sorted(self.parameters.items())
        ]
        return f"{type(self).__name__}({', '.join([*step_names, *formatted_params])})"

    def with_parameters(self, **parameters: object) -> Self:
        """Return a copy of this report with the given parameters overridden."""
        return replace(self, plan=partial(self.plan, **parameters))

    def at_rest(self, df: DataFrame) -> DataFrame:
        """Run the report in batch mode. A streaming report treats ``df`` as its only batch."""
        return self.plan(df)


def _get_step_name(step: Callable) -> str:
    if isinstance(step, partial):
        return _get_step_name(step.func)
    return getattr(step, "__name__", type(step).__name__)
