"""Exactly-once file appends, tracked in a commit log with one marker per load name."""

from collections.abc import Callable
from typing import NamedTuple

from dockpulse.sources.files import Folder, ManagedFolder


class Load(NamedTuple):
    """Identifies a load across retries. Loads sharing a name must have increasing numbers."""

    name: str
    number: int = 0


class LoadLog:
    """Commit log of the latest load and note per name. A stream only ever keeps one marker."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def last(self, name: str) -> tuple[int, str]:
        """Return the number and note of the latest load for ``name``, or ``(-1, "")`` if none."""
        for marker in (self._folder / name).subfolders():
            number, _, note = marker.partition("-")
            return int(number), note
        return -1, ""

    def has(self, load_id: Load) -> bool:
        """Return whether this load, or a later one with the same name, is committed."""
        return self.last(load_id.name)[0] >= load_id.number

    def record(self, load_id: Load, note: str = "") -> None:
        """Atomically record ``load_id`` as the latest load for its name."""
        marker_folder = self._folder / load_id.name
        marker = marker_folder / f"{load_id.number}-{note}"
        if existing_markers := marker_folder.subfolders():
            (marker_folder / existing_markers[0]).move_to(marker)
        else:
            marker.create()


def was_appended(target: Folder, load_id: Load) -> bool:
    """Return whether :func:`append_once` has fully written this load and will not rewrite it."""
    return LoadLog(target / "_loads").has(load_id)


def append_once(
    target: Folder,
    load_id: Load | None,
    write_fn: Callable[[str], None],
    rename_fn: Callable[[str], str] = str,
) -> list[str]:
    """Append a load's files to ``target`` exactly once, even if the load is retried.

    ``write_fn`` receives the path of a new, hidden staging folder. Files are moved into place
    only after the write completes, so a retry either starts over or moves the remaining files.
    Unlike Spark's streaming file sink, this leaves no manifest that would hide other writers'
    files from readers. If ``load_id`` is None, nothing is recorded and every call appends.
    Returns the first few paths added by this attempt.
    """
    load_log = LoadLog(target / "_loads")
    staging_root = target / "_attempts"
    if load_id and load_log.has(load_id):
        _, staging_name = load_log.last(load_id.name)
        return (staging_root / staging_name / "files").publish_to(target, rename_fn)

    staging_folder = ManagedFolder(staging_root)
    try:
        write_fn((staging_folder / "files").path)
    except Exception:
        staging_folder.remove()
        raise
    if load_id:
        load_log.record(load_id, staging_folder.name)
    published_paths = (staging_folder / "files").publish_to(target, rename_fn)
    staging_folder.remove()
    return published_paths
