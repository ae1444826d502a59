"""Test that results are unchanged when every task reading the input fails partway through its first attempt."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quotelake.llm.language_model import score_documents
from quotelake.llm.mixing import assign_cyclic_weights, plan_mix
from quotelake.llm.queries import packing_manifest
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

JOBS = {
    "mixing": lambda corpus: plan_mix(corpus, assign_cyclic_weights(corpus, (3, 1, 2))),
    "packing": packing_manifest,
    "scoring": lambda corpus: score_documents(
        corpus, F.lit(False), common_contexts=1 << 10, common_words=20
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_do_not_change_results(spark, job):
    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError

    corpus = documents(
        spark,
        [(n, generate_text(n, 50), str(n % 4)) for n in range(60)]
        + make_edge_case_rows(500),
    ).drop("a.b")
    assert_same_rows(
        JOBS[job](corpus.mapInArrow(fail_once, corpus.schema)), JOBS[job](corpus)
    )
