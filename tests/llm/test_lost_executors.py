"""Blocks recomputed after executor loss must stay consistent with the results and offsets held by other tasks."""

import pytest

from coppice.llm.anchor_dedup import remove_repeated_words
from coppice.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import make_documents_df, make_documents_with_duplicates
from tests.test_lost_executors import simulate_shuffle_loss


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_dedup_result_is_unchanged_after_shuffle_loss(spark, remove):
    result_df = remove(
        make_documents_df(spark, make_documents_with_duplicates(10)),
        block_bytes=5000,
        route_occurrences=3,
    )
    expected = sorted(result_df.collect())
    assert simulate_shuffle_loss(spark) > 0
    assert sorted(result_df.collect()) == expected
