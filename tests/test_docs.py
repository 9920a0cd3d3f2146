"""Check that the documentation stays in sync with the code."""

import inspect
import re
from pathlib import Path

from spokehouse.plans.directory import discover_jobs
from spokehouse.workspace import create_scratch_database

ROOT = Path(__file__).parents[1]


def test_job_docs_match_docstrings():
    job_docs = " ".join((ROOT / "docs" / "jobs.md").read_text().split())
    for name, job in discover_jobs().items():
        docstring = " ".join(inspect.getdoc(job).replace("``", "`").split())
        assert f"### `{name}` {docstring}" in job_docs


def test_readme_examples_run(spark, small_data, tmp_path, capsys):
    session = spark.newSession()
    session.catalog.setCurrentDatabase(create_scratch_database(spark, "test"))
    stage_dir = tmp_path / "inbox"
    stage_dir.mkdir()
    (stage_dir / "trips.csv").write_text("1,2024-01-01 10:00:00,,5\n")
    namespace = {
        "spark": session,
        "data": small_data,
        "inbox": str(stage_dir),
        "out": f"{tmp_path}/out",
    }
    for example in re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    ):
        exec(example, namespace)
    stdout = capsys.readouterr().out
    assert all(
        marker in stdout for marker in ("LOADED", "INSERT", "****", "docks.example")
    )
