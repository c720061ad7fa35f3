"""Atomic table writes using immutable load folders and commit markers.

Each write goes to a new folder. A commit marker is added once it is complete and validated::

    actors/load=00000001-replace-5f2c9a1e07be/current_year=2020/part-*.parquet
    actors/load=00000002-replace-44d3b6a0c812/current_year=2021/part-*.parquet
    actors/_finished/load=00000001-replace-5f2c9a1e07be

Readers see only committed loads, so a failed write leaves the table intact and a job can read the
rows it is overwriting. The protocol does not rely on renames and never deletes stored data.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from snapmart.sources.folders import Folder

LOAD = "load"
REPLACE = "replace"
APPEND = "append"

_ANY_LOAD = f"{LOAD}=*"
_MARKERS = "_finished"


@dataclass(frozen=True)
class Load:
    """A single write to a table. Load names sort in write order."""

    number: int
    mode: str
    tag: str

    @property
    def name(self) -> str:
        return f"{LOAD}={self.number:08d}-{self.mode}-{self.tag}"

    @classmethod
    def of(cls, folder: str) -> Load:
        """Parse the load from a load or partition folder path, relative to the table root."""
        number, mode, tag = (
            folder.partition("/")[0].removeprefix(f"{LOAD}=").split("-", 2)
        )
        return cls(int(number), mode, tag)


def begin_load(table: Folder, mode: str, tag: str | None = None) -> Load:
    """Return the next load, numbered after all existing loads, including uncommitted ones."""
    existing_loads = list_committed_loads(table) + [
        Load.of(name) for name in table.glob(_ANY_LOAD)
    ]
    number = max((load.number for load in existing_loads), default=0) + 1
    return Load(number, mode, tag or uuid.uuid4().hex[:12])


def finish(table: Folder, load: Load) -> None:
    """Commit a fully written load, making it visible to readers."""
    (table / _MARKERS).write_text(load.name)


def list_committed_loads(table: Folder) -> list[Load]:
    """List the committed loads, oldest first."""
    return [Load.of(name) for name in (table / _MARKERS).glob(_ANY_LOAD)]


def list_active_folders(table: Folder, partitioned: bool) -> dict[str, list[str]]:
    """Map each partition to the folders of its latest overwrite and any subsequent appends.

    An unpartitioned table has a single entry, keyed by the empty string.
    """
    committed_loads = list_committed_loads(table)
    folders = (
        table.glob(f"{_ANY_LOAD}/*=*")
        if partitioned
        else [load.name for load in committed_loads]
    )
    modes = {load.name: load.mode for load in committed_loads}
    active_folders: dict[str, list[str]] = {}
    for folder in folders:
        load_name, _, partition = folder.partition("/")
        if modes.get(load_name) == REPLACE:
            active_folders[partition] = [folder]
        elif modes.get(load_name) == APPEND:
            active_folders.setdefault(partition, []).append(folder)
    return active_folders


def list_obsolete_paths(table: Folder) -> list[str]:
    """List the folders and commit markers of overwritten, rejected and abandoned loads.

    The latest committed load and any later ones are excluded, since a write may be in progress.
    """
    # Read this first, so a load that commits during the listing is never treated as obsolete.
    latest_version = max(
        (load.number for load in list_committed_loads(table)), default=0
    )
    partitions = table.glob(f"{_ANY_LOAD}/*=*")
    active_folders = {
        folder
        for folders in list_active_folders(table, bool(partitions)).values()
        for folder in folders
    }
    active_loads = {Load.of(folder) for folder in active_folders}

    def is_obsolete(name: str) -> bool:
        return (
            Load.of(name) not in active_loads and Load.of(name).number < latest_version
        )

    return [
        *filter(is_obsolete, table.glob(_ANY_LOAD)),
        *(
            name
            for name in partitions
            if name not in active_folders and Load.of(name) in active_loads
        ),
        *(
            f"{_MARKERS}/{load.name}"
            for load in list_committed_loads(table)
            if is_obsolete(load.name)
        ),
    ]
