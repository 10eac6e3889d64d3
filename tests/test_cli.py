"""End-to-end tests for the CLI subcommands, using real files and directories."""

import json
import shutil

import pytest

from pixelmill.cli import COMMANDS, main

SHORT_TRAINING_OPTIONS = {"epochs": 3, "batch-size": 4, "rate": 0.003}


@pytest.fixture
def run(spark, capsys):
    def run(*args, **options):
        main(
            [
                *args,
                *[
                    arg
                    for name, value in options.items()
                    for arg in (f"--{name}", str(value))
                ],
            ]
        )
        return json.loads(capsys.readouterr().out or "null")

    return run


@pytest.mark.parametrize("function", COMMANDS)
def test_every_subcommand_prints_help(function, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([function.__name__.replace("_", "-"), "--help"])
    assert function.__doc__.split()[0] in capsys.readouterr().out
