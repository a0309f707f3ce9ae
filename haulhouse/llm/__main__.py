"""Run a text job from the command line: ``python -m haulhouse.llm token_counts --help``."""

from haulhouse.cli import jobs_of, main
from haulhouse.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_of(jobs))
