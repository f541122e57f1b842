import pandas as pd
import pytest

from tests.support import chains
from tillhouse.catalog import JOBS
from tillhouse.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_job_names(capsys):
    assert main(["list"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_options_and_export(tiny_chain, tmp_path):
    export_args = ["--export", str(tmp_path / "out"), "--format", "csv"]
    assert (
        main(["run", "aov_top_bottom_regions", tiny_chain, "--k", "1", *export_args])
        == 0
    )
    exported_df = pd.concat(map(pd.read_csv, (tmp_path / "out").glob("*.csv")))
    assert exported_df.set_index("side").region.to_dict() == {
        "top": "Alpha",
        "bottom": "Beta",
    }


def test_csv_export_preserves_case_and_whitespace(odd_chain, tmp_path):
    output_args = [
        "--target",
        str(tmp_path / "stored"),
        "--export",
        str(tmp_path / "out"),
    ]
    assert (
        main(["run", "clean_regions", odd_chain, *output_args, "--format", "csv"]) == 0
    )
    exported_df = pd.concat(map(pd.read_csv, (tmp_path / "out").glob("*.csv")))
    assert {"Hub", "Hub\t", "hub"} <= set(exported_df.region)


def test_queries_stored_tables_and_lists_superseded_folders(
    tiny_chain, tmp_path, capsys
):
    for _ in range(2):
        assert (
            main(["run", "clean_regions", tiny_chain, "--target", str(tmp_path)]) == 0
        )
    assert (
        main(["sql", str(tmp_path), "SELECT sum(population) FROM clean_regions"]) == 0
    )
    assert "2200" in capsys.readouterr().out
    assert main(["superseded", str(tmp_path)]) == 0
    assert capsys.readouterr().out.count("clean_regions/write=") == 1


def test_data_error_prints_message_and_returns_nonzero_exit_code(tiny_chain, capsys):
    assert main(["run", "ols_loglog", tiny_chain]) == 1
    assert "too few" in capsys.readouterr().err


def test_conflict_error_includes_key(tmp_path, capsys):
    source = chains.write_input_tables(
        tmp_path, raw_regions=[("Twice", 1, 1), ("Twice ", 2, 1)]
    )
    assert (
        main(["run", "clean_regions", source, "--target", str(tmp_path / "out")]) == 1
    )
    assert "Conflicting population for key Twice" in capsys.readouterr().err
