import time

import numpy as np
from pyspark import TaskContext
from pyspark.sql.functions import lit

from emberlake.llm.ngrams import Corpus
from emberlake.scratch import Scratch
from emberlake.session import overriding
from tests.llm.corpora import documents


def test_stalled_task_is_retried_and_totals_are_correct(spark):
    def extract_words(block):
        if TaskContext.get().attemptNumber() == 0:
            time.sleep(120)
        return {"key": block.words, "count": np.ones(len(block.words), np.int8)}

    with Scratch(spark, "stalled") as scratch:
        corpus = Corpus(documents(spark, [(1, "a b a")]), scratch, lit(0), lower=False)
        start_time = time.monotonic()
        with overriding(
            spark, {"spark.sql.execution.pyspark.udf.idleTimeoutSeconds": "10"}
        ):
            assert corpus.total(extract_words, count=np.add).overall() == (3, 2)
        assert time.monotonic() - start_time < 120
