"""Test that a Python worker releases a task's memory when the task finishes."""

import subprocess
import sys
from pathlib import Path

# Runs in a subprocess so that the task cannot reuse memory freed by earlier tests.
WORKER_SCRIPT = """
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa

from tallyhouse.llm import tasks

def resident_mb():
    return int(re.search(r"RssAnon:\\s+(\\d+)", Path("/proc/self/status").read_text())[1]) // 1024

def work(batches):
    columns = [pa.repeat(number, 10_000) for number in range(2_500)]
    remembered.extend(columns[::100])
    return batches

remembered, batch = [], pa.record_batch({"text": [b"a"]})
tasks.ship_package = lambda _: None
rows = SimpleNamespace(sparkSession=None, mapInArrow=lambda task, _: list(task(iter([batch]))))
before = resident_mb()
assert tasks.map_partitions(rows, work, "text binary") == [batch]
print(resident_mb() - before)
"""


def test_worker_releases_memory_after_200_mb_task():
    retained_mb = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], cwd=Path(__file__).parents[2]
    )
    assert int(retained_mb) < 40
