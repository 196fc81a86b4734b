"""Tests that results are unchanged when some shuffle output is lost and recomputed."""

import pytest

from tests.llm.corpus import make_documents, generate_prose
from tests.test_lost_work import collect_before_and_after_shuffle_loss
from tillmart.llm.queries import pack_documents
from tillmart.llm.simhash import drop_near_duplicates


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("operator", [drop_near_duplicates, pack_documents])
def test_output_is_unchanged_after_shuffle_loss(spark, operator):
    shuffled_df = make_documents(
        spark, [generate_prose(n % 40, 300) for n in range(120)]
    ).repartition(4, "doc_id")
    baseline, recomputed = collect_before_and_after_shuffle_loss(
        operator(shuffled_df).repartition(3, "doc_id")
    )
    assert baseline == recomputed != []
