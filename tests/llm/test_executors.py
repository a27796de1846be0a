"""What tasks run must work where the library isn't installed, and on texts without an end."""

from __future__ import annotations

import subprocess
import sys
import time

from pyspark import cloudpickle

from logsift.llm import surrogates

ALONE = """
import sys
from pyspark import cloudpickle
function = cloudpickle.loads(sys.stdin.buffer.read())
assert "logsift" not in sys.modules
print(function("name", "Frau \\u00d6z\\u0142 Smith", b"key", {}))
"""


def test_surrogates_without_the_library(tmp_path):
    code = cloudpickle.dumps(surrogates._replaced)
    done = subprocess.run([sys.executable, "-c", ALONE], input=code, capture_output=True, cwd=tmp_path, env={"PYTHONIOENCODING": "utf-8"}, check=False)
    assert done.returncode == 0, done.stderr.decode()
    assert done.stdout.decode().strip() == surrogates._replaced("name", "Frau Özł Smith", b"key", {})


def test_a_million_letters():
    # Made-up text like encoded binary data, with an invented address after it.
    start = time.perf_counter()
    found = list(surrogates.find_personal(f"{'QUJD' * 250_000} jo.doe@mail.org"))
    assert [kind for *_, kind in found] == ["email"] and time.perf_counter() - start < 30
