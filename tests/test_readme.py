"""Tests that the README lists every job and that its example runs."""

import re
from pathlib import Path

from ridecast.registry import all_jobs

README = (Path(__file__).resolve().parents[1] / "README.md").read_text()


def test_every_job_is_listed():
    assert [name for name in all_jobs() if f"`{name}`" not in README] == []


def test_library_example_runs(shop_table, tmp_path):
    namespace = {
        "sales": shop_table.drop("signal"),
        "next_week": shop_table.drop("label"),
        "folder": tmp_path,
    }
    exec(re.findall(r"```python\n(.*?)```", README, re.DOTALL)[-1], namespace)
    assert namespace["forecast"].stat.corr("prediction", "signal") > 0.99
    assert (tmp_path / "model" / "stages").exists()
