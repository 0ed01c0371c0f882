"""Run a job: ``python -m tickloom JOB --input DIR``."""

from tickloom.cli import main

if __name__ == "__main__":
    main()
