"""Run a corpus job: ``python -m harvestlens.llm JOB DATA_DIR``."""

from harvestlens.cli import main
from harvestlens.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
