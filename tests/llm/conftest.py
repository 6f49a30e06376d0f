"""Session and vocabulary folder for the tests of the text operators."""

from __future__ import annotations

import os

import pytest

from timeweave import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "text-tests", 4, {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return lambda name: os.path.join(folder, name)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts: null, empty, blank, repeated, long, without spaces, and an extra column."""
    base = "the quick brown fox jumps over the lazy dog and runs far away from here "
    texts = [None, "", " \n\t ", base * 3, base * 3, base * 3 + "now", "naïve café 漢字 😀", base * 400, "x" * 5000, "a  b\n \n c", "one line\none line\nother"]
    rows = [(i, t, "score" if i % 2 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
