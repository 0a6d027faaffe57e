"""Test that the README quick start runs as written."""

import re
from pathlib import Path

README = Path(__file__).parent.parent / "README.md"


def get_first_code_block(language):
    return re.search(f"```{language}\n(.*?)```", README.read_text(), re.DOTALL)[1]


def test_quick_start_prints_gold_table(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.chdir(tmp_path)
    Path("products").mkdir()
    Path("products/fares.yml").write_text(get_first_code_block("yaml"))
    # Use an absolute path because Spark keeps the working directory it was started in.
    exec(
        get_first_code_block("python").replace('"lake"', repr(str(tmp_path / "lake"))),
        {},
    )
    assert re.search(r"\| +1\| +20\.0\|", capsys.readouterr().out)
