"""Replace folders with staged output using a journaled commit that can recover from a crash at any point."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession

from cuadre.filesystem import Location

# Subfolders of a root: one for staging commits, one for archiving the entries they replace.
JOURNAL, REPLACED = "_journal", "_replaced"

_PLAN = "plan.json"
_DECIDED = "_DECIDED"
_CLEARED = "_CLEARED"
_DONE = "_DONE"


def _generate_unique_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class StagedCommit:
    """A journaled change to the entries under a root. New entries are staged in ``prepared`` at their final relative paths.

    Nothing else is modified until :meth:`commit` records its plan. After that only idempotent renames remain:
    outgoing entries are first archived in ``_replaced``, where they are retained, then incoming entries are moved into place.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self._spark = spark
        self._root = root
        self._folder = folder
        self.name = folder.rpartition("/")[2]
        self.prepared = f"{folder}/prepared"

    @classmethod
    @contextmanager
    def begin(
        cls, spark: SparkSession, root: str, target_name: str
    ) -> Iterator[StagedCommit]:
        """Start a staged commit. Its folder is removed when the block exits, unless it is recorded but not fully applied."""
        staged_commit = cls(
            spark, root, f"{root}/{JOURNAL}/{target_name}/{_generate_unique_name()}"
        )
        try:
            yield staged_commit
        finally:
            if not staged_commit._is_unfinished():
                commit_folder = Location(spark, staged_commit._folder)
                commit_folder.discard_at_exit()
                commit_folder.discard()

    @classmethod
    def unfinished(
        cls, spark: SparkSession, root: str, target_name: str
    ) -> StagedCommit | None:
        """Return the target's commit that was recorded but not fully applied, if any."""
        commits = (
            cls(spark, root, folder)
            for folder in Location(spark, f"{root}/{JOURNAL}/{target_name}").children()
        )
        return next(
            (
                staged_commit
                for staged_commit in commits
                if staged_commit._is_unfinished()
            ),
            None,
        )

    @property
    def note(self) -> str:
        """The metadata passed to :meth:`commit`, for readers to use while the commit is unfinished."""
        return self._plan["note"]

    def superseded(self) -> set[str]:
        """Return the outgoing entries, or an empty set once they have all been archived."""
        return set() if self._file(_CLEARED).exists() else set(self._plan["outgoing"])

    def commit(
        self, outgoing: Sequence[str], incoming: Sequence[str], note: str
    ) -> None:
        """Write the plan and the commit marker, then apply the renames."""
        self._file(_PLAN).write_text(
            json.dumps({"outgoing": outgoing, "incoming": incoming, "note": note})
        )
        self._file(_DECIDED).write_text("")
        self.finish()

    def finish(self) -> None:
        """Apply any pending renames and mark the commit as done."""
        root = Location(self._spark, self._root)
        if outgoing := self.superseded():
            root.move(
                sorted(outgoing),
                Location(
                    self._spark, f"{self._root}/{REPLACED}/{_generate_unique_name()}"
                ),
            )
            self._file(_CLEARED).write_text("")
        Location(self._spark, self.prepared).move(self._plan["incoming"], root)
        self._file(_DONE).write_text("")

    @cached_property
    def _plan(self) -> dict:
        return json.loads(self._file(_PLAN).read_text())

    def _is_unfinished(self) -> bool:
        return not self._file(_DONE).exists() and self._file(_DECIDED).exists()

    def _file(self, name: str) -> Location:
        return Location(self._spark, f"{self._folder}/{name}")
