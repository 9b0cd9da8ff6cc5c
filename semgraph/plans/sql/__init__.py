"""Reference DuckDB SQL for the deterministic jobs, written against views of the input tables.

These statements are executable specifications: short, unoptimized and not used by any Spark job.
Each file is named after its job. A ``-- include <name>`` line expands to the common table
expressions in ``shared/<name>.sql``.
"""

import re
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Return every SQL statement with its includes expanded, keyed by job name."""
    scripts = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    scripts_by_job = {script.name.removesuffix(".sql"): script for script in scripts}
    return {
        name: _expand_includes(scripts_by_job[name].read_text("utf-8"))
        for name in sorted(scripts_by_job)
    }


def _expand_includes(text: str) -> str:
    def resolve_include(match: re.Match) -> str:
        return _expand_includes(
            (files(__name__) / "shared" / f"{match[1]}.sql").read_text("utf-8").strip()
        )

    return re.sub(r"^-- include (\w+)", resolve_include, text, flags=re.MULTILINE)
