"""End-to-end tests for the hybrid job: file I/O, evaluation, restarts and the CLI."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from starcast import cli
from starcast.schema import USER_NUMERIC_COLUMNS, VOTE_COLUMNS
from starcast.sources.text_output import PREDICTIONS_HEADER
from tests.support import (
    read_part_files,
    run_sql_to_pandas,
)


def read_published_predictions(output_dir: Path) -> list[tuple]:
    part_files = read_part_files(output_dir)
    assert {lines[0] for lines in part_files} == {PREDICTIONS_HEADER}
    records = (line.split(",") for lines in part_files for line in lines[1:])
    return [
        (user, business, float(prediction)) for user, business, prediction in records
    ]


@pytest.fixture
def data_folder(tmp_path) -> Path:
    """Create an input directory with one file of synthetic data per dataset."""
    input_dir = tmp_path / "data"
    input_dir.mkdir()
    user = {"user_id": "u1", **dict.fromkeys((*USER_NUMERIC_COLUMNS, "visiting_since"))}
    business = {"business_id": "b1", "review_count": 1, "is_open": None}
    review = {"business_id": "b1", **dict.fromkeys(VOTE_COLUMNS)}
    files = {
        "ratings.csv": [
            "who,where,stars",
            "u1,b1,5",
            "who,where,stars",
            "u2,b1,2.0",
            "u2,b2,",
        ],
        "pairs.csv": ["user_id,business_id", "u2,b1", "user_id,business_id", "u3,b1"],
        "user.json": [json.dumps(user | {"average_stars": "4.5", "friends": ["u2"]})],
        "business.json": [json.dumps(business | {"stars": 3.5, "attributes": None})],
        "review_train.json": [json.dumps(review | {"useful": 2, "date": "2016-1-5"})],
        "checkin.json": [json.dumps({"business_id": "b1", "time": {"Mon-8": 2}})],
        "tip.json": [json.dumps({"business_id": "b1", "date": "2019-12-22"})],
        "photo.json": [],
    }
    for name, lines in files.items():
        (input_dir / name).write_text("".join(f"{line}\n" for line in lines))
    return input_dir


def test_predict_writes_single_file_for_unlabelled_pairs(
    spark, data_folder, tmp_path, capsys
):
    paths = map(str, (data_folder, data_folder / "pairs.csv", tmp_path / "out.csv"))
    options = f"--rounds 2 --depth 1 --single-file --report --curve --journal {tmp_path}/journal"
    cli.main(["predict", *paths, *options.split()])
    assert len((tmp_path / "out.csv").read_text().splitlines()) == 3
    assert capsys.readouterr().out.count("|NULL|NULL|") == 5
    assert read_part_files(tmp_path / "out.csv.log/_curve") and any(
        tmp_path.glob("journal/*/pass-*")
    )


def test_cli_commands_run_end_to_end(spark, small_tables, tmp_path, capsys):
    data_dir, output_dir, model_dir, scores_dir = (
        str(tmp_path / name) for name in ("data", "out", "model", "scores")
    )
    training_args = ["--rounds", "5", "--depth", "2", "--curve"]
    cli.main(["export", small_tables, data_dir])
    cli.main(
        [
            "predict",
            data_dir,
            f"{data_dir}/pairs.csv",
            output_dir,
            "--compare",
            "business",
            *training_args,
        ]
    )
    cli.main(["evaluate", output_dir, f"{data_dir}/pairs.csv"])
    assert "rmse" in capsys.readouterr().out
    cli.main(["import", data_dir, f"{tmp_path}/tables"])
    cli.main(["train", f"{tmp_path}/tables", model_dir, *training_args])
    for directory in (output_dir, model_dir):
        (curve,) = read_part_files(Path(directory, "_curve"))
        assert [line.split("\t")[0] for line in curve] == ["iter", *"01234"]
    cli.main(["score", small_tables, model_dir, scores_dir])
    n_pairs = len(run_sql_to_pandas("FROM score_pairs", small_tables))
    assert (
        len(read_published_predictions(Path(output_dir)))
        == len(read_published_predictions(Path(scores_dir)))
        == n_pairs
    )
