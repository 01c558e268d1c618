import pickle
import subprocess
import sys
from types import SimpleNamespace

import pyarrow as pa

from lurewatch.llm.sharing import share
from lurewatch.llm.texts import Words


def test_a_shared_object_works_where_the_package_cannot_be_imported():
    session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    sent = share(session, Words.of(pa.array(["to be or not to be"])))
    task = "import pickle, sys; sys.modules['lurewatch'] = None; print(*pickle.load(sys.stdin.buffer).coded()[1])"
    assert (
        subprocess.check_output([sys.executable, "-c", task], input=sent).strip()
        == b"0 1 2 3 0 1"
    )
