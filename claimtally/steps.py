"""Named job steps, used to report where an error occurred."""

from collections.abc import Iterator
from contextlib import contextmanager

_STEP_NOTE_PREFIX = "in step: "


@contextmanager
def step(name: str) -> Iterator[None]:
    """Add the step name as a note to any exception raised from the block or decorated function."""
    try:
        yield
    except Exception as error:
        error.add_note(_STEP_NOTE_PREFIX + name)
        raise


def get_failed_step_path(error: Exception) -> str:
    """Return the steps that an exception propagated through, from outermost to innermost."""
    names = [
        note.removeprefix(_STEP_NOTE_PREFIX)
        for note in getattr(error, "__notes__", ())
        if note.startswith(_STEP_NOTE_PREFIX)
    ]
    return " > ".join(reversed(names)) or "run"
