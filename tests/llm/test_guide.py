"""Check that the ``loanbook.llm`` README stays in sync with the code."""

import os
import re
from importlib import import_module, resources

GUIDE = (resources.files("loanbook.llm") / "README.md").read_text()


def test_every_listed_operator_exists():
    operators = re.findall(r"^\| [^|]+ \| `(\w+)\.(\w+)` \|", GUIDE, re.MULTILINE)
    assert len(operators) == 10
    assert all(
        hasattr(import_module(f"loanbook.llm.{module}"), name)
        for module, name in operators
    )


def test_readme_example_runs(spark, sample_dir, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", GUIDE, re.DOTALL)
    folders = dict(
        data_dir=sample_dir, output=tmp_path, tokenizer_dir=os.environ["TOKENIZER_DIR"]
    )
    exec(example, {"spark": spark, **folders})
    sequences = spark.read.parquet(str(tmp_path / "sequences"))
    assert sequences.groupBy().avg("length").first()[0] > 2000
