"""Tests for the modelling job, the full refresh and the CLI."""

from dataclasses import replace

import pytest

from aerostrata.cli import main
from tests.records import silver, values


def test_unknown_config_key_exits_with_usage_error(tmp_path, capsys):
    (tmp_path / "bad.toml").write_text("raw_folder = 'x'")
    with pytest.raises(SystemExit, match="2"):
        main(["refresh", f"{tmp_path}/bad.toml"])
    assert "raw_folder" in capsys.readouterr().err
