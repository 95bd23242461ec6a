"""The command line: ``python -m bidloom.llm JOB --data-dir DIR [--output-dir DIR]``."""

from bidloom.cli import main
from bidloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
