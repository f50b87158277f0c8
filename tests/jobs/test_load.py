"""The malformed lines in these tests are synthetic."""

from datetime import date

from railwait.jobs.load import (
    LoadCounts,
    get_bad_line_table,
    load_exports,
    get_loaded_table,
)
from railwait.session import session_settings
from tests.support import assert_rows


def put_object(tmp_path, key: str, content: str) -> None:
    (tmp_path / "store" / key).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / "store" / key).write_bytes(content.encode())


def load(spark, tmp_path) -> LoadCounts:
    return load_exports(
        spark, f"{tmp_path}/store", f"{tmp_path}/table", f"{tmp_path}/progress"
    )


def test_loads_each_file_once_and_quarantines_bad_lines(spark, tmp_path):
    assert load(spark, tmp_path) == LoadCounts(0, 0, 0)
    name = "transformed_a b+é%.json"
    valid_line = '{"seconds":-1,"station":"É ","arrival_id":7}\r'
    lines = [valid_line, " \t", '{"seconds":"9"}', "[]", '{"se']
    put_object(tmp_path, f"gold/2024/02/05/{name}", "\n".join(lines))
    put_object(tmp_path, "gold/2024/02/05/Transformed_1.json", lines[0])
    put_object(tmp_path, "gold/undated/transformed_1.json", lines[0])
    assert load(spark, tmp_path) == LoadCounts(files=1, good_lines=1, bad_lines=3)

    put_object(
        tmp_path, f"gold/2024/02/04/{name}", '\n{"seconds":5,"line_name":null}\n'
    )
    assert load(spark, tmp_path) == LoadCounts(1, 1, 0)
    assert load(spark, tmp_path) == LoadCounts(0, 0, 0)
    assert_rows(
        get_loaded_table(spark, f"{tmp_path}/table").read(),
        [
            (date(2024, 2, 5), name, 1, "7", None, "É ", -1),
            (date(2024, 2, 4), name, 2, None, None, None, 5),
        ],
    )
    quarantined_df = (
        get_bad_line_table(spark, f"{tmp_path}/table").read().drop("export_date")
    )
    assert_rows(
        quarantined_df, [(name, line_no, lines[line_no - 1]) for line_no in (3, 4, 5)]
    )


def test_preserves_line_numbers_when_file_is_split_across_partitions(spark, tmp_path):
    content = "".join(f'{{"seconds":{line_no}}}\n' for line_no in range(1, 2001))
    put_object(tmp_path, "gold/2024/02/05/transformed_0.json", content)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        assert load(spark, tmp_path) == LoadCounts(1, 2000, 0)
    loaded_df = (
        get_loaded_table(spark, f"{tmp_path}/table")
        .read()
        .select("line_number", "seconds")
    )
    assert_rows(loaded_df, [(line_no, line_no) for line_no in range(1, 2001)])
