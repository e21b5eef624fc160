"""Serialize summaries without embedding their class definitions."""

import io
import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle


class Serializer:
    """Pickle values returned by `user_code`. Create it on the driver and use it in all tasks.

    Classes that may not be installed on executors are pickled by value with all their methods,
    which costs milliseconds and kilobytes each time. Instead, the classes referenced by `user_code`
    are shipped with the serializer once per task, and summaries refer to them by integer ID.
    """

    def __init__(self, user_code: Any):
        classes: dict[type, None] = {}
        _dumps(user_code, classes.setdefault)
        self._classes = list(classes)
        self._numbers = {cls: class_id for class_id, cls in enumerate(classes)}

    def pack(self, value: Any) -> bytes:
        return _dumps(value, self._numbers.get)

    def unpack(self, data: bytes) -> Any:
        return _Unpickler(io.BytesIO(data), self._classes).load()


def _dumps(value: Any, get_class_id: Callable[[type], int | None]) -> bytes:
    buffer = io.BytesIO()
    _Pickler(buffer, get_class_id).dump(value)
    return buffer.getvalue()


class _Pickler(cloudpickle.Pickler):
    def __init__(self, file: io.BytesIO, get_class_id: Callable[[type], int | None]):
        super().__init__(file)
        self._number_of = get_class_id

    def persistent_id(self, value: Any) -> int | None:
        return self._number_of(value) if isinstance(value, type) else None


class _Unpickler(pickle.Unpickler):
    def __init__(self, file: io.BytesIO, classes: list[type]):
        super().__init__(file)
        self._classes = classes

    def persistent_load(self, class_id: int) -> type:
        return self._classes[class_id]
