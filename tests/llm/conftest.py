"""Verify for every corpus test that executors do not need tillframe installed."""

import pickle
import subprocess
import sys

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

LOAD_WITHOUT_TILLFRAME = """
import pickle, sys
sys.modules["tillframe"] = None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.fixture(autouse=True, scope="module")
def tasks_are_self_contained():
    original_dumps = CloudPickleSerializer.dumps
    pickled_tasks = set()

    def dump_and_record(serializer, task):
        pickled = original_dumps(serializer, task)
        if not isinstance(task, Broadcast):
            pickled_tasks.add(pickled)
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dump_and_record)
        yield
    subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_TILLFRAME],
        input=pickle.dumps(pickled_tasks),
        check=True,
    )
