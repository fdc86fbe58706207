"""Fields of JSON records whose layout nobody declared.

Nested objects are opened, whatever their depth, and their names joined by dots. Numbers stay
as written, and arrays stay whole, as compact JSON text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from lakeops.session import ship_by_value

ship_by_value(__name__)


class Number(str):
    """A number as written in the body."""


class Object(list):
    """A JSON object: (name, value) pairs in the order of the body."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def parse_object(body: str | None) -> Object | None:
    """The object that a body holds, or None when it is anything else."""
    try:
        found = json.loads(body or "", object_pairs_hook=Object, parse_float=Number,
                           parse_int=Number, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, Object) else None


def records_of(page: Object, is_record: bool) -> list:
    """The elements of a page's ``value`` array, or the page itself if it is a record."""
    if is_record:
        return [page]
    value = dict(page).get("value")
    return value if isinstance(value, list) and not isinstance(value, Object) else []


def opened(record: Object, prefix: str = "") -> Iterator[tuple[str, object]]:
    """Every (dotted name, value) of a record; an empty object has none."""
    for name, value in record:
        if isinstance(value, Object):
            yield from opened(value, f"{prefix}{name}.")
        else:
            yield prefix + name, value


def compact(value: object) -> str:
    """JSON text without blanks between tokens."""
    if isinstance(value, Object):
        return "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return str(value) if isinstance(value, Number) else json.dumps(value, ensure_ascii=False)


def as_text(value: object) -> str | None:
    """A field as text: strings without quotes, null as None. Halves of surrogate pairs,
    which no UTF-8 text can hold, become question marks."""
    text = value if value is None or isinstance(value, str) else compact(value)
    return text and text.encode(errors="replace").decode()
