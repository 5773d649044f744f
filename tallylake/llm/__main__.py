"""CLI entry point for the training-data jobs: ``python -m tallylake.llm --help``."""

from tallylake.cli import main
from tallylake.llm.jobs import COMMANDS

if __name__ == "__main__":
    main(commands={command.__name__: command for command in COMMANDS})
