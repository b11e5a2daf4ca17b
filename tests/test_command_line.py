"""End-to-end CLI tests, from settings and CSV files to a leaderboard and predictions."""

import csv
import json
import logging

import pytest

from tabpodium import TrainingRun
from tabpodium.__main__ import main
from tests.sample_tables import generate_voyages
from tests.support import index_by_first_column

HEADER = ["Id", "Late", "Berth", "Wind", "Load", "Home.Port", "Hull"]


@pytest.fixture
def train(spark, tmp_path, folder):
    """Return a function that runs the ``train`` command with the given settings JSON."""
    with open(tmp_path / "train.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [HEADER, *generate_voyages(), (400, None, "a", 1, 1.0, "north", 1)]
        )

    def run_train(settings, *options):
        (tmp_path / "settings.json").write_text(settings)
        input_args = [
            "--settings",
            f"{tmp_path}/settings.json",
            "--csv",
            f"{tmp_path}/train.csv",
        ]
        main(["train", "--run", folder, *input_args, *options])

    return run_train


def make_settings_json(target, *names):
    settings = {
        "target_column": target,
        "algorithm_list": [{"name": name} for name in names],
    }
    return json.dumps(settings, indent=2)


def test_train_report_and_score(spark, train, tmp_path, folder, capsys, caplog):
    with caplog.at_level(logging.INFO, "tabpodium"):
        settings = make_settings_json("late", "NaiveBayes", None, "LogisticRegression")
        train(settings, "--id", "Id", "--drop-unlabelled")
    leaderboard = capsys.readouterr().out
    assert 0 < leaderboard.index("NaiveBayes") < leaderboard.index("LogisticRegression")
    assert "negative values in Load" in caplog.text
    run = TrainingRun.load(spark, folder)
    assert index_by_first_column(run.nulls())["Late"].null_values_count == 1
    assert run.preview().filter("name = 'label'").count() == 5

    train(settings, "--id", "Id", "--drop-unlabelled")
    assert capsys.readouterr().out == leaderboard
    with pytest.raises(ValueError, match="a run on other records"):
        train(settings, "--id", "Id")

    main(["report", "--run", folder, "diagnostics"])
    assert "Home.Port_num" in capsys.readouterr().out

    main(
        [
            "score",
            "--run",
            folder,
            "--csv",
            f"{tmp_path}/train.csv",
            "--output",
            f"{folder}/out",
        ]
    )
    scored_df = spark.read.parquet(f"{folder}/out")
    assert scored_df.columns == [
        "source_file",
        *HEADER,
        "unreadable",
        "predicted",
        "probability",
    ]
    assert scored_df.filter("predicted IN ('yes', 'no')").count() == 401
    assert scored_df.filter("predicted = Late").count() > 0.8 * 401


def test_selects_input_columns_and_persists_reports(spark, train, folder, capsys):
    column_args = ["--inputs", "Wind", "Load", "Home.Port", "--exclude", "Wind"]
    train(make_settings_json("Late", "NaiveBayes"), *column_args)
    assert TrainingRun.load(spark, folder).data.preparation.features == [
        "Load",
        "Home.Port_num",
    ]
    cases = {
        "nulls": "Wind",
        "minimum": "-19.0",
        "preview": "Home.Port_num",
        "treatments": "skew",
    }
    for report, expected in cases.items():
        capsys.readouterr()
        main(["report", "--run", folder, report])
        assert expected in capsys.readouterr().out


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        # Synthetic example of malformed JSON.
        ('{"target_column": "Late", ', "bad_json"),
        (make_settings_json("Late ", "NaiveBayes"), "unknown_target"),
        (make_settings_json("Home_Port", "NaiveBayes"), "unknown_target"),
        (
            make_settings_json("Late", "NaiveBayes", "Oracle"),
            "unknown_classifier 'Oracle'",
        ),
    ],
)
def test_invalid_settings_fail_before_writing_output(
    train, tmp_path, settings, complaint
):
    with pytest.raises(ValueError, match=complaint):
        train(settings)
    assert not (tmp_path / "output").exists()
