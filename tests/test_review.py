"""Test that tuned model evaluation runs both searches concurrently to keep the cluster busy."""

from threading import Barrier

from siltwind.jobs import training
from siltwind.ml import search
from siltwind.ml.splits import with_split
from tests.support import generate_labelled_samples, values


def test_tree_and_forest_searches_run_concurrently(spark, monkeypatch):
    start_barrier = Barrier(2, timeout=20)

    def wrap_with_barrier(search_fn):
        def wait_and_run(*args):
            start_barrier.wait()
            return search_fn(*args)

        return wait_and_run

    for name in ("search_trees", "search_forests"):
        monkeypatch.setattr(search, name, wrap_with_barrier(getattr(search, name)))
    split_df = with_split(generate_labelled_samples(spark, 400))
    ranges = search.TreeParamRanges(max_depth=[3])
    confusion_df = training.evaluate_tuned_models(
        split_df, ranges, 1, 2, search.ForestGrid([2], [5], 3), 2
    )
    n_test = split_df.filter("split = 'test'").count()
    totals_df = confusion_df.groupBy("model", "max_depth").sum("n")
    assert values(totals_df) == [("forest", 2, n_test), ("tree", 3, n_test)]
