"""Test that operators run from the CLI when the library is not installed on the executors."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import airtime


def test_cli_writes_report_from_different_working_directory(small_dir, tmp_path):
    script = (
        f"import sys; sys.path.insert(0, {str(Path(airtime.__file__).parents[1])!r}); "
        "from airtime.llm.__main__ import main; main()"
    )
    command = [sys.executable, "-c", script, "bpe", small_dir, "report"]
    subprocess.run(
        command, cwd=tmp_path, env=os.environ | {"PYTHONPATH": ""}, check=True
    )
    documents = pq.read_table(f"{small_dir}/documents.parquet")
    assert len(pq.read_table(tmp_path / "report")) == len(documents)
