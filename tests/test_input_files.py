"""Tests for the strict readers, input layouts and folder import. All records are synthetic."""

import json
from datetime import date

import pytest

from starcast.plans.ingest import import_folder
from starcast.schema import USER_NUMERIC_COLUMNS
from starcast.sources.tables import read_table

USER_RECORD = {"user_id": "u", **dict.fromkeys(USER_NUMERIC_COLUMNS)}
REVIEW_RECORD = {
    "business_id": "b",
    "useful": " 2 ",
    "funny": None,
    "cool": 0,
    "date": "2016-1-5",
}


def write_records(path, *records) -> str:
    lines = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def test_import_folder_needs_no_mappings_and_keeps_existing_data_on_failure(
    spark, tmp_path
):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "tables")
    input_dir.mkdir()
    files = {
        "site_train.csv": ["user,business,stars", "u,b,4", "u,b,", "v,b,1"],
        "user.json": [
            USER_RECORD | {"visiting_since": "2001-1-1"},
            USER_RECORD | {"visiting_since": "2019-12-30"},
        ],
        "business.json": [
            {"business_id": "b", "review_count": "7", "stars": 3.5, "is_open": 1}
        ],
        "review_train.json": [REVIEW_RECORD | {"date": "2019-12-22"}],
        "checkin.json": [
            '{"business_id": "b", "time": {"Mon-8": 9, "Mon-8": " 2", "Tue-8": 3}}'
        ],
        "tip.json": [{"business_id": "b", "date": "2019-12-31"}],
        "photo.json": [],
    }
    for name, records in files.items():
        write_records(input_dir / name, *records)
    assert sorted(import_folder(spark, str(input_dir), output_dir).collect()) == [
        ("business", "b", 2, None, 2.5, 10.0, 5, 1, 0),
        ("user", "u", 1, 2, None, None, None, None, None),
    ]
    write_records(input_dir / "site_train.csv", "user,business,stars")
    write_records(input_dir / "photo.json", "{")
    with pytest.raises(Exception, match="photo.json"):
        import_folder(spark, str(input_dir), output_dir)
    assert read_table(spark, output_dir, "ratings").count() == 3
