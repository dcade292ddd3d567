"""Helpers for inspecting the scan and shuffle metrics of executed Spark plans."""

import re
from contextlib import contextmanager


def _scala_seq_to_list(scala_sequence):
    return [scala_sequence.apply(index) for index in range(scala_sequence.size())]


class ExecutedPlans:
    """Query plans executed inside an `observed` block."""

    def __init__(self, spark):
        self._spark = spark
        self.scans = []
        self.plans = []

    def rows_scanned(self, *substrings):
        """Sum the output rows of the file scans whose description contains every substring."""
        return sum(
            count
            for desc, count in self.scans
            if all(substring in desc for substring in substrings)
        )

    def shuffled_columns(self):
        """Return the set of input columns for each shuffle in the physical plans."""
        plan_text = "\n".join(plan.physicalPlanDescription() for plan in self.plans)
        exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    def rows_shuffled_to_tasks(self):
        """Return the number of shuffle records read by each task."""
        store = self._spark.sparkContext._jsc.sc().statusStore()
        stages = {
            stage
            for plan in self.plans
            for stage in _scala_seq_to_list(plan.stages().toList())
        }
        tasks = (
            task
            for stage in stages
            for task in _scala_seq_to_list(store.taskList(stage, 0, 10_000))
        )
        metrics = (task.taskMetrics() for task in tasks)
        return [
            m.get().shuffleReadMetrics().recordsRead() for m in metrics if m.isDefined()
        ]


@contextmanager
def observed(spark):
    store = spark._jsparkSession.sharedState().statusStore()
    executed = ExecutedPlans(spark)

    def run_marker_query():
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList(store.executionsCount() - 1, 1).head().executionId()

    start_id = run_marker_query()
    yield executed
    for execution_id in range(start_id + 1, run_marker_query()):
        if store.execution(execution_id).isEmpty():
            continue
        executed.plans.append(store.execution(execution_id).get())
        metric_values = {
            entry._1(): entry._2()
            for entry in _scala_seq_to_list(
                store.executionMetrics(execution_id).toList()
            )
        }
        for node in _scala_seq_to_list(store.planGraph(execution_id).allNodes()):
            if node.desc().startswith("FileScan"):
                (rows_metric,) = (
                    metric
                    for metric in _scala_seq_to_list(node.metrics())
                    if "output rows" in metric.name()
                )
                count = metric_values.get(rows_metric.accumulatorId(), "0")
                executed.scans.append((node.desc(), int(count.replace(",", ""))))
