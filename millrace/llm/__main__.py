"""``python -m millrace.llm JOB`` runs one of the corpus jobs."""

import sys

from millrace.cli import main
from millrace.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs={name: getattr(queries, name) for name in queries.__all__}))
