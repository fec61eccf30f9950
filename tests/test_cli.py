"""Tests for the CLI and settings validation."""

import pyarrow.parquet as pq
import pytest

from harvestlens.catalog import all_jobs
from harvestlens.cli import build_parser, main
from harvestlens.settings import StudySettings
from tests.helpers import write_tables


def test_help_lists_and_describes_every_job(capsys):
    parser = build_parser()
    help_text = parser.format_help()
    for name, job in all_jobs().items():
        assert name in help_text
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_passes_options_to_job_and_saves_output(spark, tmp_path):
    crops = [
        (country, 2000, "Mace", 1.0) for country in ("Aland", "Bora, Rep.", "France")
    ]
    data_dir = write_tables(tmp_path, crops=crops)
    output_path = str(tmp_path / "saved")
    options = ["--save", output_path, "--excluded-from-crops", "Aland", "Bora, Rep."]
    main(["crop_features", data_dir, *options])
    assert pq.read_table(output_path)["country"].to_pylist() == ["France"]


def test_prints_sql_query_result(spark, odd_dir, capsys):
    query = "SELECT count(*) AS salty FROM full_data WHERE item = 'Steady salt'"
    main(["stage_sql_views", odd_dir, "--question", query])
    assert "|salty|\n+-----+\n|20   |" in capsys.readouterr().out


@pytest.mark.parametrize("setting", [{"train_share": 1.5}, {"smoothing": 0}])
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        StudySettings(**setting)
