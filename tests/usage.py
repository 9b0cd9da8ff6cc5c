"""Helpers for measuring memory usage and shuffle volume."""

import tracemalloc


def measure_peak_memory_mb(action):
    """Return the peak memory, in MB, allocated by Python and NumPy while running ``action``."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def collect_shuffle_metrics(df):
    """Execute the DataFrame and return the column names and record count of each shuffle."""

    def iter_shuffles(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_shuffles(plan.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_shuffles(plan.plan())
        elif node_type == "ShuffleExchangeExec":
            record_count = plan.metrics().apply("shuffleRecordsWritten").value()
            yield [*plan.schema().fieldNames()], record_count
        for child_index in range(plan.children().size()):
            yield from iter_shuffles(plan.children().apply(child_index))

    df.collect()
    return [*iter_shuffles(df._jdf.queryExecution().executedPlan())]


def count_shuffled_records(df, column):
    """Execute the DataFrame and count the records written by shuffles that include ``column``."""
    return sum(
        count for columns, count in collect_shuffle_metrics(df) if column in columns
    )
