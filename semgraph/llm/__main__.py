"""Run a text job by name: ``python -m semgraph.llm JOB DATA_DIR [--out OUT_DIR]``."""

from semgraph.cli import discover_jobs, main
from semgraph.llm import jobs

main(available=discover_jobs(jobs))
