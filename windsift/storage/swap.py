"""Crash-safe replacement of a folder with a fully written staging folder.

A swap takes two renames: the old folder into `<path>.archive`, then the new one into its place. On an object store a
rename is a non-atomic, file-by-file copy that can itself be interrupted. Every step is therefore recorded in a journal,
from which any later run can resume the swap. Nothing is ever deleted.

    <path>.archive/_journal/0000000002.0-planned
    <path>.archive/20110401T060000.000000/...
"""

import json
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from windsift.storage.folder import Folder, ManagedFolder

SUCCESS_MARKER = "_SUCCESS"

# A swap is delivered only when the run that planned it completes it. Until then, no caller has received its result.
_PLANNED = "0-planned"
_RETIRED = "1-retired"
_INSTALLED = "2-installed"
_DELIVERED = "3-delivered"


class FolderSwapper:
    """Swaps new versions of a folder into place and archives the old ones. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.target = Folder(spark, path)
        self.archive = Folder(spark, f"{self.target.path}.archive")
        self._journal = Folder(spark, f"{self.archive.path}/_journal")

    def new_draft(self) -> ManagedFolder:
        """Return a staging folder for the next version."""
        return ManagedFolder(self.spark, self.archive.path, "draft-")

    def install(self, staging: ManagedFolder) -> Folder | None:
        """Swap `staging` into place and return the archive folder of the previously `delivered` version, if any."""
        self.finish()
        swap_id = self._last()[0] + 1
        archive_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        previous = self.delivered()
        previous = previous and (
            archive_name
            if previous is self.target
            else previous.path.rpartition("/")[2]
        )
        self._note(
            swap_id,
            _PLANNED,
            json.dumps(
                {"draft": staging.name, "retired": archive_name, "before": previous}
            ),
        )
        self.finish()
        self._note(swap_id, _DELIVERED)
        return self._archived(previous) if previous else None

    def finish(self) -> bool:
        """Complete any in-progress swap, and return whether there was one."""
        swap_id, state = self._last()
        if state >= _INSTALLED:
            return False
        plan = self._plan(swap_id)
        if state == _PLANNED:
            self._move(self.target, self._archived(plan["retired"]))
            self._note(swap_id, _RETIRED)
        self._move(self._archived(plan["draft"]), self.target)
        self._note(swap_id, _INSTALLED)
        return True

    def under_way(self) -> bool:
        """Return whether a swap is in progress, in which case the folder may be incomplete even if it looks valid."""
        return self._last()[1] < _INSTALLED

    def delivered(self) -> Folder | None:
        """Return the version left by the last successful run, if any. Only valid when no swap is in progress."""
        swap_id, state = self._last()
        if state == _DELIVERED:
            return self.target if self.target.last_match("*") else None
        previous = self._plan(swap_id)["before"]
        return self._archived(previous) if previous else None

    def _move(self, source: Folder, destination: Folder) -> None:
        """Rename a folder or resume an interrupted rename, archiving any duplicate files it left behind."""
        if source.has("."):
            _move_missing(source, destination)
        if source.has("."):
            source.move_to(f"{self.archive.path}/_leftover-{uuid4().hex}")

    def _last(self) -> tuple[int, str]:
        swap_id, state = (
            self._journal.last_match("[0-9]*") or f"0.{_DELIVERED}"
        ).split(".")
        return int(swap_id), state

    def _plan(self, swap_id: int) -> dict[str, str | None]:
        return json.loads(self._journal.read_text(f"{swap_id:010d}.{_PLANNED}"))

    def _note(self, swap_id: int, state: str, text: str = "") -> None:
        self._journal.publish_text(f"{swap_id:010d}.{state}", text)

    def _archived(self, name: str) -> Folder:
        return self.archive.child(name)


def _move_missing(source: Folder, destination: Folder) -> None:
    """Recursively move the entries missing from `destination`, with the success marker last."""
    if not destination.has("."):
        source.move_to(destination.path)
    elif source.is_folder():
        for name in sorted(source.names(), key=SUCCESS_MARKER.__eq__):
            _move_missing(source.child(name), destination.child(name))
