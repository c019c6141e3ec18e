import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from llm_helpers import ODD, table


@pytest.fixture
def odd(spark):
    docs = table(spark, ODD, [None if i % 3 == 0 else "en" for i in range(len(ODD))], [None, "b"] * 5)
    return docs.unionByName(docs.filter("doc_id = 8"))
