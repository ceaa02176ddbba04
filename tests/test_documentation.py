"""Check that the documentation stays in sync with the code."""

import inspect
import re
from pathlib import Path

from loanbook.plans.catalog import QUERIES
from tests.documented import DOCUMENTED_SCHEMAS

ROOT = Path(__file__).parents[1]


def test_documented_query_descriptions_match_docstrings():
    text = (ROOT / "docs" / "queries.md").read_text()
    descriptions = dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", text, re.MULTILINE))
    assert descriptions == {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }


def test_every_query_has_documented_schema():
    assert list(DOCUMENTED_SCHEMAS) == list(QUERIES)


def test_readme_examples_run(spark, sample_dir, tmp_path, capsys):
    examples = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    for example in examples:
        exec(example, {"spark": spark, "data_dir": sample_dir, "output": tmp_path})
    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("slump", "risk_multiple", "state_exposure_share")
    )
