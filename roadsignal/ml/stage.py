"""Base class and param helper for this library's Spark ML stages."""

from __future__ import annotations

from typing import Any, ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept params as keyword arguments and use default params persistence."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **settings: Any):
        super().__init__()
        if unknown := sorted(name for name in settings if not self.hasParam(name)):
            raise TypeError(f"{type(self).__name__} has no setting {unknown}")
        self._setDefault(**self.defaults)
        self._set(**settings)

    def setting(self, name: str) -> Any:
        return self.getOrDefault(name)
