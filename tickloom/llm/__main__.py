"""Run a text job: ``python -m tickloom.llm --help``."""

from tickloom.cli import main
from tickloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
