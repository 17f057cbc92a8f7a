"""Results must not change when shuffle output is lost and recomputed, as happens after an executor failure."""

from caregrid.llm import queries
from caregrid.llm.sql import NEAR_DUPLICATE_CLASSES
from caregrid.operators.tasks import run_concurrently
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_dir,
    collect_tuples,
)
from tests.test_recovery import losing_shuffle_output


def test_results_are_unchanged_after_shuffle_output_loss(spark, large_spark):
    data_dir = get_data_dir("sf0.01")
    deduplicated = collect_tuples(queries.substring_dedup(spark, data_dir))
    with losing_shuffle_output(large_spark, seconds=1):
        run_concurrently(
            large_spark,
            lambda: assert_matches_sql(
                queries.jaccard_join(large_spark, data_dir),
                data_dir,
                NEAR_DUPLICATE_CLASSES,
            ),
            lambda: assert_rows_equal(
                queries.substring_dedup(large_spark, data_dir), deduplicated
            ),
        )
