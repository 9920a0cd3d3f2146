"""Test that the examples in the package's README run unmodified."""

import re
from pathlib import Path

from spokehouse import llm
from spokehouse.llm.jobs import get_vocabulary_path


def test_examples_run(spark, small_data):
    readme = (Path(llm.__file__).parent / "README.md").read_text()
    namespace = {
        "spark": spark,
        "data": small_data,
        "vocabulary": get_vocabulary_path(),
    }
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert 0 < namespace["harmless"].count() <= namespace["articles"].count()
    sequences = namespace["sequences"].collect()
    assert sequences and all(
        len(row.token_ids) == 4 * row.length <= 4 * 2048 for row in sequences
    )
