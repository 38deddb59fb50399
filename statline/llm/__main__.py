"""Run a corpus job: `python -m statline.llm --help`."""

from statline.catalog import discover_jobs
from statline.cli import main
from statline.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
