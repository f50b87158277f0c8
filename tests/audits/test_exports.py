from railwait.audits.exports import audit_exports, lines_of_folder
from railwait.catalog import load_query_sql
from railwait.session import session_settings
from tests import odd_tables
from tests.support import assert_matches_sql, assert_rows


def test_folder_audit_matches_sql_on_equivalent_table(spark, tmp_path, odd_data):
    for name, _, content in odd_tables.staged_files():
        (tmp_path / name).write_bytes(content.encode())
    audit_df = audit_exports(lines_of_folder(spark, str(tmp_path)))
    assert_matches_sql(audit_df, load_query_sql()["staged_export_audit"], odd_data)


def test_file_split_across_partitions_is_counted_once(spark, tmp_path):
    name = "transformed_a+b 100% é.json"
    line = '{"seconds": 1}\n'
    (tmp_path / name).write_text(line * 1000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        audit_df = audit_exports(lines_of_folder(spark, str(tmp_path)))
        assert_rows(audit_df, [(name, len(line) * 1000, 1000, 0, "ok")])


def test_missing_folder_returns_no_rows(spark, tmp_path):
    assert_rows(audit_exports(lines_of_folder(spark, str(tmp_path / "missing"))), [])
