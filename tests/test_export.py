"""Tests that rerunning an export recovers from a crash at any step."""

import shutil
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from tests.support import at, make_df, collect_sorted
from windsift.jobs.export import export_histories
from windsift.storage.export import recover_export, read_by_key
from windsift.storage.folder import Folder
from windsift.storage.series import HISTORY_SCHEMA

OLD, NEW = {1: 1.0, 2: 1.0}, {2: 5.0, 3: 5.0}
REPORT = [(1, "withdrawn", 1, 0), (2, "replaced", 1, 1), (3, "created", 0, 1)]
# A swap performs six renames: four journal entries, interleaved with the two data directories.
RENAME_STEPS = [
    "planned",
    "old folder",
    "retired",
    "new folder",
    "installed",
    "delivered",
]


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "export")


@pytest.fixture
def export(spark, folder):
    def run_export(mw_by_gen_id, replace=True):
        history_df = make_df(
            spark,
            HISTORY_SCHEMA,
            [
                (at("12:00"), 1.0, mw, gen_id, 9.0)
                for gen_id, mw in mw_by_gen_id.items()
            ],
        )
        return collect_sorted(
            export_histories(history_df, folder, replace),
            "gen_id",
            "action",
            "n_before",
            "n_after",
        )

    return run_export


def read_exported_values(spark, folder):
    return dict(
        collect_sorted(read_by_key(spark, folder, HISTORY_SCHEMA), "gen_id", "gen_mw")
    )


@contextmanager
def stopping_at(number, halfway=False):
    """Simulate a crash just before the rename with zero-based index `number`.

    With `halfway`, mimic a non-atomic object store rename that fails after moving one dataset and copying the
    `_SUCCESS` marker.
    """
    original_rename = Folder._rename
    call_counter = count()

    def failing_rename(self, source, target):
        if next(call_counter) < number:
            return original_rename(self, source, target)
        if halfway:
            source, target = (Path(path.toUri().getPath()) for path in (source, target))
            target.mkdir()
            shutil.move(min(source.glob("gen_id=*")), target)
            shutil.copy(source / "_SUCCESS", target)
            (target / min(source.glob("gen_id=*")).name).mkdir()
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "_rename", failing_rename)
        yield


@pytest.mark.parametrize(
    ("rename", "halfway"),
    [
        *((name, False) for name in RENAME_STEPS),
        ("old folder", True),
        ("new folder", True),
    ],
)
def test_rerun_after_crash_returns_same_report_as_uninterrupted_run(
    spark, folder, export, rename, halfway
):
    export(OLD)
    with stopping_at(RENAME_STEPS.index(rename), halfway):
        export(NEW)
    if halfway:
        with pytest.raises(FileNotFoundError):
            read_exported_values(spark, folder)
    assert export(NEW) == REPORT
    assert read_exported_values(spark, folder) == NEW
    assert export(NEW) == [(2, "replaced", 1, 1), (3, "replaced", 1, 1)]


def test_recovers_from_repeated_crashes(spark, folder, export):
    export(OLD)
    for rename_index in (2, 1, 5, 7):
        with stopping_at(rename_index):
            export({4: 1.0})
    assert export(NEW) == REPORT and read_exported_values(spark, folder) == NEW


def test_crashed_first_export_can_be_rerun_without_replace(export):
    with stopping_at(3):
        export(OLD, replace=False)
    assert export(OLD, replace=False) == [(1, "created", 0, 1), (2, "created", 0, 1)]
    with pytest.raises(FileExistsError):
        export(NEW, replace=False)


def test_overwrite_still_requires_replace_after_crash(spark, folder, export):
    export(OLD)
    with stopping_at(RENAME_STEPS.index("new folder")):
        export(NEW)
    assert recover_export(spark, folder) and not recover_export(spark, folder)
    assert read_exported_values(spark, folder) == NEW
    with pytest.raises(FileExistsError):
        export(OLD, replace=False)
    assert export(NEW) == REPORT
