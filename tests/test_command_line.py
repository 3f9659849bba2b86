import re

import pytest

from lanewise.cli import main
from lanewise.plans.stores import Stores
from lanewise.sources.tables import read_table

SMALL_MODEL_ARGS = "--trials 0 --trees 4 --depth 2"

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    return main(command.split())


def test_stage_reports_missing_prerequisite(odd_dir, tmp_path, caplog):
    for stage, prerequisite in [("train", "enrich"), ("assess", "train")]:
        assert run(f"run --data {odd_dir} --output {tmp_path} --stage {stage}") == 1
        assert f"run the {prerequisite} stage first" in caplog.text


def test_what_if_reports_verdict_or_validation_errors(odd_dir, capsys, caplog):
    assert run(f"what-if --data {odd_dir} --country u.s. --unit-price 40") == 0
    assert re.search(r"country +\| USA.*verdict", capsys.readouterr().out, re.DOTALL)
    assert run(f"what-if --data {odd_dir} --quantity two") == 1
    assert "out of range: quantity" in caplog.text


def test_named_query_prints_results(odd_dir, capsys):
    assert run(f"query best_threshold --data {odd_dir}") == 0
    assert "macro_f1" in capsys.readouterr().out


def test_csv_export_runs_through_ingest_load_experiment_and_assess(
    spark, odd_dir, tmp_path, capsys
):
    rows = "".join(
        f"{line_id},Paris,Francia,{line_id - 20},10\n" for line_id in range(60)
    )
    header = (
        "line_id,Order City,Order Country,Order Profit Per Order,Order Item Total\n"
    )
    (tmp_path / "export.csv").write_text(header + rows)
    assert run(f"ingest --input {tmp_path}/export.csv --output {tmp_path}/lines") == 0
    assert (
        run(f"load --data {odd_dir} --load monday {tmp_path}/lines --output {tmp_path}")
        == 0
    )
    assert (
        run(
            f"experiment fit --input {tmp_path}/enriched --output {tmp_path} {SMALL_MODEL_ARGS}"
        )
        == 0
    )
    assert "probability" in capsys.readouterr().out
    assert (
        run(f"assess --data {odd_dir} --model {tmp_path}/model --output {tmp_path}")
        == 0
    )
    assert read_table(spark, f"{tmp_path}/assessments").count() > 0


def test_stream_fails_fast_when_model_is_missing(odd_dir, tmp_path):
    path_args = f"--data {odd_dir} --input {tmp_path} --model {tmp_path}/absent --output {tmp_path}/out"
    assert run(f"stream assess {path_args}") == 1
    assert not (tmp_path / "out").exists()
