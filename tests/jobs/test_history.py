"""The malformed files in this test are synthetic."""

import json

from railwait import schemas
from railwait.jobs.history import decode_history
from tests.support import assert_rows, at, record, table


def test_decodes_each_object_to_prediction_with_ingest_metadata_or_fallbacks():
    full_record = record(
        90, vehicleId=7, direction="inbound", platformName="2", batch_index=4
    )
    files = [
        (
            "arrivals_raw_20240205T000100000000_p0_o1.json",
            at(999),
            json.dumps(full_record | {"ingested_at": "2024-02-05T00:00:30.5"}),
        ),
        (
            "arrivals_raw_list.json",
            at(200),
            json.dumps([5, record("90", ingested_at="noon")]),
        ),
        ("arrivals_raw_cut.json", at(300), '{"id": "a"'),
        ("notes.json", at(400), json.dumps(full_record)),
    ]
    assert_rows(
        decode_history(table(files, schemas.BRONZE_FILES)),
        [
            ("a", "Red", "Quay", 90, "7", "inbound", "2", at(30.5), 4, at(60)),
            ("a", "Red", "Quay", None, None, None, None, at(200), 1, at(200)),
        ],
    )
