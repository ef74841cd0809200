"""Entry point for the corpus jobs: `python -m wardlake.llm <job> <data_dir> [options]`."""

from wardlake.cli import main
from wardlake.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
