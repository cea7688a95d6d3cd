"""Split the bytes of a CSV upload into records, lazily, so a caller can stop after the header."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

_LONE_RETURN = re.compile("\r(?!\n)")
# The standard reader would end a record at a lone carriage return, too; a lone
# surrogate, which no decoded text holds, stands in for it.
_STAND_IN = "\ud800"


def csv_records(content: bytes | None, encoding: str) -> Iterator[list[str]]:
    """The records of one file, the header first; blank lines hold none."""
    csv.field_size_limit(2**31 - 1)
    text = _LONE_RETURN.sub(_STAND_IN, (content or b"").decode(encoding))
    swapped = _STAND_IN in text
    for record in csv.reader(io.StringIO(text, newline="")):
        if record:
            yield [v.replace(_STAND_IN, "\r") for v in record] if swapped else record
