from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from railwait import schemas
from railwait.errors import JobFailed
from railwait.jobs import upload
from railwait.jobs.export import export_gold, read_export
from railwait.jobs.upload import UploadCounts
from railwait.sources import file_tasks
from railwait.sources.files import assemble_files
from railwait.sources.storage import Location, ManagedFolders
from tests.support import assert_rows, at, stage_widths, table

GOLD_ROWS = [
    (None, "", ' "É"\n \\', -1),
    ("a", None, None, 2**63 - 1),
    ("a", None, None, 2**63 - 1),
]

# Synthetic contents: uploads must treat files as opaque bytes.
STAGED_FILES = {
    "transformed_0.json": b'{"seconds":\xff',
    "transformed_a b%.json": b"",
    "notes.txt": b"x",
}


@pytest.fixture
def staging(tmp_path) -> Path:
    (tmp_path / "staging").mkdir()
    for name, content in STAGED_FILES.items():
        (tmp_path / "staging" / name).write_bytes(content)
    return tmp_path / "staging"


def upload_on(day_offset: int, spark, staging: Path) -> UploadCounts:
    target = str(staging.parent / "store")
    return upload.upload_exports(
        spark, str(staging), target, lit(at(day_offset * 86_400))
    )


def objects(store: Path) -> dict[str, bytes]:
    files = (file for file in (store / "gold").rglob("*") if file.is_file())
    return {str(file.relative_to(store)): file.read_bytes() for file in files}


def test_export_overwrites_previous_export_without_data_loss(spark, tmp_path):
    export_gold(table(GOLD_ROWS * 9, schemas.GOLD), str(tmp_path), files=3)
    names = export_gold(table(GOLD_ROWS * 5, schemas.GOLD), str(tmp_path), files=2)
    assert names == ["transformed_0.json", "transformed_1.json"]
    assert sorted(file.name for file in tmp_path.glob("*.json")) == names
    assert_rows(read_export(spark, str(tmp_path)), GOLD_ROWS * 5)


@pytest.mark.parametrize("files, scan_tasks", [(1, 4), (2, 4), (3, 1)])
def test_large_export_files_are_split_across_tasks(spark, tmp_path, files, scan_tasks):
    staging = tmp_path / "a b%"
    gold_df = table(GOLD_ROWS * 40, schemas.GOLD).coalesce(scan_tasks)
    export_gold(gold_df, str(staging), files=4)
    with stage_widths(spark) as task_counts:
        names = export_gold(gold_df, str(staging), files, rows_per_part=10)

    assert 12 in task_counts
    assert names == [f"transformed_{index}.json" for index in range(files)]
    assert sorted(file.name for file in staging.glob("[!._]*")) == names
    assert {len((staging / name).read_bytes().splitlines()) for name in names} == {
        120 // files
    }
    assert_rows(read_export(spark, str(staging)), GOLD_ROWS * 40)


def test_export_rejects_directory_with_unrelated_files(staging):
    with pytest.raises(JobFailed, match="notes.txt"):
        export_gold(table(GOLD_ROWS, schemas.GOLD), str(staging))
    assert {file.name for file in staging.iterdir()} == set(STAGED_FILES)


def test_upload_is_idempotent_and_preserves_bytes(spark, tmp_path, staging):
    assert upload_on(0, spark, staging) == UploadCounts(uploaded=2, failed=0)
    assert upload_on(1, spark, staging) == UploadCounts(0, 0)

    expected = {
        f"gold/2024/02/05/{name}": STAGED_FILES[name] for name in list(STAGED_FILES)[:2]
    }
    assert objects(tmp_path / "store") == expected
    assert_rows(
        upload.list_stored_objects(spark, str(tmp_path / "store")),
        [
            (key, len(content), sha256(content).hexdigest())
            for key, content in expected.items()
        ],
    )


def test_failed_upload_is_isolated_and_retried_with_same_key(spark, tmp_path, staging):
    blocked_path = tmp_path / "store/gold/2024/02/05/transformed_0.json"
    blocked_path.mkdir(parents=True)
    assert upload_on(0, spark, staging) == UploadCounts(uploaded=1, failed=1)
    assert upload.get_successful_uploads(spark, str(tmp_path / "store")).count() == 1

    blocked_path.rmdir()
    assert upload_on(1, spark, staging) == UploadCounts(uploaded=1, failed=0)
    assert blocked_path.read_bytes() == STAGED_FILES["transformed_0.json"]
    assert len(objects(tmp_path / "store")) == 2


def test_interrupted_copy_leaves_no_partial_file(tmp_path, staging, monkeypatch):
    class FailingDigest:
        def update(self, chunk):
            raise OSError("made-up failure")

    monkeypatch.setattr(file_tasks.hashlib, "sha256", FailingDigest)
    paths = {
        "file_path": f"file:{staging}/transformed_0.json",
        "target_path": f"file:{tmp_path}/store/gold/copy.json",
    }
    assert file_tasks.copy_file(file_tasks.FileSystemCache(), paths) == {
        "error": "made-up failure"
    }
    assert objects(tmp_path / "store") == {}


def test_large_file_is_uploaded_in_byte_ranges_and_retried(spark, tmp_path, staging):
    def upload_in_ranges() -> UploadCounts:
        files_df = upload.list_staged_exports(spark, str(staging))
        return upload.upload_files(
            files_df, f"{tmp_path}/store", lit(at(0)), range_bytes=5
        )

    blocked_path = tmp_path / "store/gold/2024/02/05/transformed_0.json"
    blocked_path.mkdir(parents=True)
    assert upload_in_ranges() == UploadCounts(uploaded=1, failed=1)
    assert list(objects(tmp_path / "store").values()) == [b""]

    blocked_path.rmdir()
    assert upload_in_ranges() == UploadCounts(uploaded=1, failed=0)
    content = STAGED_FILES["transformed_0.json"]
    assert (
        blocked_path.read_bytes() == content and len(objects(tmp_path / "store")) == 2
    )
    digests = b"".join(
        sha256(content[start : start + 5]).digest() for start in (0, 5, 10)
    )
    assert_rows(
        upload.get_successful_uploads(spark, f"{tmp_path}/store").select("sha256"),
        [(sha256(b"").hexdigest(),), (f"{sha256(digests).hexdigest()}-3",)],
    )


def test_failed_byte_range_preserves_existing_file(tmp_path, staging):
    target = tmp_path / "store/gold/copy.json"
    target.parent.mkdir(parents=True)
    target.write_bytes(b"earlier")
    sizes = {"transformed_0.json": 12, "notes.txt": 2}
    sources = [
        (f"file:{staging}/{name}", size, f"file:{target}")
        for name, size in sizes.items()
    ]
    schema = "file_path string, size_bytes bigint, target_path string"

    (result,) = assemble_files(table(sources, schema), range_bytes=6).collect()
    assert result.sha256 is None and "notes.txt has changed" in result.error
    assert objects(tmp_path / "store") == {"gold/copy.json": b"earlier"}


def test_retried_task_distinguishes_renamed_temp_file_from_missing_one(tmp_path):
    temp_file = tmp_path / ".draft"
    target = tmp_path / "copy.json"
    temp_file.write_bytes(b"new")
    target.write_bytes(b"old")
    row = {
        "draft_path": f"file:{temp_file}",
        "target_path": f"file:{target}",
        "error": None,
    }
    row["inode"] = str(temp_file.stat().st_ino)
    fs_cache = file_tasks.FileSystemCache()

    assert file_tasks.finish_draft(
        fs_cache, row | {"draft_path": f"file:{temp_file}-lost"}
    )["error"]
    assert [file_tasks.finish_draft(fs_cache, row) for _ in range(2)] == [{}, {}]
    assert target.read_bytes() == b"new"


def test_restaged_filename_is_uploaded_as_new_file(spark, tmp_path, staging):
    upload_on(0, spark, staging)
    (staging / "transformed_0.json").write_bytes(b"{}")
    assert upload_on(1, spark, staging) == UploadCounts(1, 0)
    assert objects(tmp_path / "store")["gold/2024/02/06/transformed_0.json"] == b"{}"


def test_upload_without_staged_files_does_not_create_target(spark, tmp_path):
    assert upload_on(0, spark, tmp_path / "staging") == UploadCounts(0, 0)
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize("is_blocked", [False, True])
def test_exported_files_are_deleted_only_after_successful_upload(
    tmp_path, staging, is_blocked
):
    if is_blocked:
        (tmp_path / "store/gold/2024/02/05/transformed_0.json").mkdir(parents=True)
    gold_df = table(GOLD_ROWS * 9, schemas.GOLD)
    counts = upload.export_and_upload_gold(
        gold_df, str(staging), str(tmp_path / "store"), 2, lit(at(0))
    )

    assert counts == UploadCounts(uploaded=2 - is_blocked, failed=is_blocked)
    remaining_files = [file.name for file in staging.glob("export-*/transformed_*")]
    assert remaining_files == ["transformed_0.json"] * is_blocked
    assert {file.name for file in staging.iterdir()} >= set(STAGED_FILES)


def test_cleanup_deletes_only_uploaded_files_in_managed_folder(
    spark, tmp_path, staging
):
    managed = ManagedFolders()
    run_dir = Path(managed.make(Location(spark, str(staging)), "own").path)
    for name in ("transformed_1.json", "transformed_2.json", "notes.txt"):
        (run_dir / name).write_text("{}")
    (tmp_path / "store/gold/2024/02/05/transformed_2.json").mkdir(parents=True)
    files_df = upload.list_staged_exports(spark, str(staging), recursive=True)

    assert upload.upload_files(
        files_df, f"{tmp_path}/store", lit(at(0)), managed
    ) == UploadCounts(3, 1)
    assert {file.name for file in run_dir.iterdir()} == {
        "transformed_2.json",
        "notes.txt",
    }
    assert {file.name for file in staging.iterdir()} == {*STAGED_FILES, run_dir.name}


@pytest.fixture
def ship(spark, tmp_path):
    """Provide a helper that exports and uploads the given number of unique rows.

    The helper returns the upload counts and the stored row count per day of the month.
    """

    def run(num_rows: int, num_files: int, day: int) -> tuple[UploadCounts, dict]:
        gold_df = table(
            [("a", "Red", "Quay", n) for n in range(num_rows)], schemas.GOLD
        )
        now = lit(at((day - 5) * 86_400))
        counts = upload.export_and_upload_gold(
            gold_df, f"{tmp_path}/staging", f"{tmp_path}/store", num_files, now
        )
        stored_rows = upload.read_store(spark, f"{tmp_path}/store").collect()
        assert len(stored_rows) == len(set(stored_rows))
        return counts, Counter(row.export_date.day for row in stored_rows)

    return run


def test_export_and_upload_overwrites_only_its_date_partition(tmp_path, ship):
    assert ship(90, 3, day=5) == (UploadCounts(3, 0), {5: 90})
    assert ship(60, 3, day=6) == (UploadCounts(3, 0), {5: 90, 6: 60})
    assert ship(30, 2, day=5)[1] == {5: 30, 6: 60}
    assert not list((tmp_path / "staging").iterdir())


@pytest.mark.parametrize("next_day, expected", [(6, {5: 90, 6: 30}), (5, {5: 30})])
def test_failed_upload_is_retried_or_superseded(
    spark, tmp_path, ship, next_day, expected
):
    blocked_path = tmp_path / "store/gold/2024/02/05/transformed_2.json"
    blocked_path.mkdir(parents=True)
    assert ship(90, 3, day=5)[0] == UploadCounts(uploaded=2, failed=1)
    blocked_path.rmdir()

    assert ship(30, 2, next_day) == (UploadCounts(3, 0), expected)
    assert upload_on(9, spark, tmp_path / "staging") == UploadCounts(0, 0)


def test_upload_completes_partially_uploaded_export(spark, tmp_path, ship):
    blocked_path = tmp_path / "store/gold/2024/02/05/transformed_0.json"
    blocked_path.mkdir(parents=True)
    ship(90, 3, day=5)
    blocked_path.rmdir()

    assert upload_on(9, spark, tmp_path / "staging") == UploadCounts(1, 0)
    assert upload.read_store(spark, f"{tmp_path}/store").distinct().count() == 90
    assert (
        upload.get_uploaded_staging_files(
            spark, f"{tmp_path}/staging", f"{tmp_path}/store"
        ).count()
        == 1
    )
