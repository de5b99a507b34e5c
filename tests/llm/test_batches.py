"""Memory of tasks that work on batches of texts."""

import subprocess
import sys

# Reads two large batches of invented texts and a small one, and prints how many MB of memory that left in use.
READ = """
import re
import pyarrow as pa
from adlens.llm.batches import text_slices

def used():
    with open("/proc/self/smaps_rollup") as file:
        return int(re.search(r"\\nPss_Anon:\\s+(\\d+)", file.read())[1]) // 1024

def batches():
    for rows in (60_000, 60_000, 1):
        yield pa.RecordBatch.from_arrays([pa.array(["some words " * 100, None] * rows)], names=["text"])

before = used()
for part in text_slices(batches(), "text", 16 << 20):
    part.column("text").fill_null("")
print(used() - before)
"""


def test_memory_of_earlier_batches_is_given_back():
    found = subprocess.run([sys.executable, "-c", READ], capture_output=True, text=True, check=True)
    assert int(found.stdout) < 45


# Runs a task that gathers invented words in a table, as long as it runs, and prints how many MB that left in use.
GATHER = READ.split("def batches")[0] + """
from adlens.llm.batches import giving_back
kept = []

@giving_back
def run(batches):
    table = []
    for batch in batches:
        table += [b"word %d" % i * 100 for i in range(100_000)]
        kept.append(b"result" * 100)
        yield batch

before = used()
list(run(range(2)))
print(used() - before)
"""


def test_memory_of_a_tasks_tables_is_given_back():
    found = subprocess.run([sys.executable, "-c", GATHER], capture_output=True, text=True, check=True)
    assert int(found.stdout) < 30
