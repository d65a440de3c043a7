"""Test the workflows end to end, from CSV inputs to output files."""

import pandas as pd
import pytest

from cellcast import cli
from cellcast.plans import cleaning, features
from cellcast.schema import TRAINING_FEATURES, csv_name
from tests.support import assert_same_rows, read_csv_parts, run_sql


@pytest.fixture(scope="module")
def csv_options(awkward_dir, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    options = {}
    for option, table in {
        "train": "train_readings",
        "test": "test_readings",
        "draft": "submission_draft",
    }.items():
        table_pdf = (
            run_sql(awkward_dir, f"SELECT * FROM {table}")
            .to_pandas()
            .rename(columns=csv_name)
        )
        table_pdf.to_csv(csv_dir / f"{option}.csv", index=False)
        options[option] = f"--{option}={csv_dir / option}.csv"
    return options


@pytest.fixture(scope="module")
def study(spark, csv_options, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("study")
    for stale_output in ("forecast/submission.csv", "preparation/train_matrix.csv"):
        (output_dir / stale_output).mkdir(parents=True)
        (output_dir / stale_output / "part-99999.csv").write_text(
            "Index,demand\n-1,0.5\n"
        )
    cli.main(["study", *csv_options.values(), f"--output={output_dir}", "--trees=2"])
    return output_dir


def test_manifest_lists_every_output(study):
    manifest = pd.read_parquet(study / "manifest")
    assert manifest.stage.value_counts().to_dict() == {
        "exploration": 13,
        "forecast": 8,
        "audit": 6,
        "preparation": 11,
    }
    assert list(manifest.output[manifest.row_count == 0]) == ["submission_problems"]
    for row in manifest[manifest.stage.isin(["audit", "exploration"])].itertuples():
        assert len(pd.read_parquet(study / row.stage / row.output)) == row.row_count


def test_forecast_reports_run_settings(study):
    settings = pd.read_parquet(study / "forecast" / "settings").query(
        "setting == 'trees'"
    )
    assert dict(zip(settings.model, settings.value, strict=True)) == {
        "deep": "2",
        "sampled": "2",
        "plain": "2",
    }
    row_counts = (
        pd.read_parquet(study / "forecast" / "set_sizes")
        .set_index("set_name")
        .row_count
    )
    validation = pd.read_parquet(study / "forecast" / "validation")
    assert set(zip(validation.fit_rows, validation.scored_rows, strict=True)) == {
        (row_counts["fit"], row_counts["validation"])
    }


def test_exported_matrices_are_complete(study, awkward_dir):
    feature_names = list(map(csv_name, TRAINING_FEATURES))
    for split, leading_columns in {
        "train": ["Index", "demand"],
        "test": ["Index"],
    }.items():
        matrix = read_csv_parts(study / "preparation" / f"{split}_matrix.csv")
        assert list(matrix.columns) == [*leading_columns, *feature_names] and matrix[
            feature_names
        ].notna().all(axis=None)
        assert (
            len(matrix)
            == run_sql(awkward_dir, f"SELECT * FROM {split}_readings").num_rows
        )
    metadata = read_csv_parts(study / "preparation" / "feature_types.csv")
    assert list(metadata.feature) == feature_names
    assert list(metadata.type) == ["numeric"] * 36 + ["categorical_label_encoded"] * 9


def test_forecast_accepts_custom_fit_and_validation_days(spark, awkward_dir, tmp_path):
    input_options = [
        f"--{split}={awkward_dir}/{split}_readings.parquet"
        for split in ("train", "test")
    ]
    cli.main(
        [
            "forecast",
            *input_options,
            f"--output={tmp_path}",
            "--trees=1",
            "--fit-day=45",
            "--validation-day=46",
        ]
    )
    days = run_sql(
        awkward_dir, "SELECT day_no FROM train_readings WHERE isfinite(demand)"
    )["day_no"].to_pylist()
    validation = pd.read_parquet(tmp_path / "validation")
    assert set(zip(validation.fit_rows, validation.scored_rows, strict=True)) == {
        (days.count(45), days.count(46))
    }


def test_ingests_csv_directory(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text("Index,demand\n1,0.5\n2,0.5,surplus\n")
    (tmp_path / "inbox" / "b.csv").write_text("Weather,Index\nSunny,3\n")
    cli.main(["ingest", f"--files={tmp_path}/inbox", f"--output={tmp_path}"])
    assert [
        len(pd.read_parquet(tmp_path / table))
        for table in ("train", "test", "rejected")
    ] == [1, 1, 1]
    assert "rejected" in capsys.readouterr().out


def test_runs_single_job_by_name(spark, awkward_dir, tmp_path):
    cli.main(
        ["job", "temporal_holdout", f"--data={awkward_dir}", f"--output={tmp_path}"]
    )
    splits = pd.read_parquet(tmp_path / "result").split_name
    row_counts = [
        len(pd.read_parquet(tmp_path / name)) for name in ("fit", "validation", "full")
    ]
    assert row_counts == [
        (splits == "fit").sum(),
        (splits == "validation").sum(),
        len(splits),
    ]
    assert cli.discover_jobs()["temporal_holdout"] is features.temporal_holdout


def test_stacked_readings_round_trip_to_train_and_test(spark, awkward_dir, tmp_path):
    cleaning.stack_readings(spark, awkward_dir, str(tmp_path))
    train_query = (
        "SELECT * REPLACE (nullif(demand, 'nan'::DOUBLE) AS demand) FROM train_readings"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "train")), run_sql(awkward_dir, train_query)
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "test")),
        run_sql(awkward_dir, "SELECT * FROM test_readings"),
    )
