"""Track completed stages so that an interrupted run can resume."""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event, Lock

from pyspark.sql import SparkSession

from siltwind.storage import files
from siltwind.storage.scratch import scratch_scope

log = logging.getLogger(__name__)

Stage = Callable[[str, Callable[[], object]], None]


@contextmanager
def resumable_run(
    spark: SparkSession, folder: str, *arguments: object
) -> Iterator[Stage]:
    """Yield ``run_stage(name, func)``, which calls ``func`` unless the stage already completed.

    Only the latest run in ``folder`` can be resumed, and only if it had the same arguments and did
    not complete. Otherwise the run starts over, because the input may have changed. Stages may run
    in multiple threads; after one fails, no new stage starts.
    """
    path = f"{folder}/run.json"
    run_arguments = [str(argument) for argument in arguments]
    previous_state = _load_state(spark, path)
    is_resuming = (
        previous_state.get("arguments") == run_arguments and not previous_state["ended"]
    )
    completed_stages = previous_state["finished"] if is_resuming else []
    state_lock, failure_event = Lock(), Event()

    def save_state(ended: bool) -> None:
        state = {
            "arguments": run_arguments,
            "finished": completed_stages,
            "ended": ended,
        }
        files.write_text(spark, path, json.dumps(state, indent=2))

    def run_stage(name: str, func: Callable[[], object]) -> None:
        if failure_event.is_set():
            return
        if name in completed_stages:
            log.info("stage %s had already finished", name)
            return
        log.info("stage %s starts", name)
        try:
            with scratch_scope(spark):
                func()
        except Exception:
            failure_event.set()
            raise
        with state_lock:
            completed_stages.append(name)
            save_state(ended=False)

    save_state(ended=False)
    yield run_stage
    save_state(ended=True)


def _load_state(spark: SparkSession, path: str) -> dict:
    """Load the saved state, or return an empty dict if the file is missing or partially written."""
    if not files.exists(spark, path):
        return {}
    try:
        return json.loads(files.read_text(spark, path))
    except ValueError:
        return {}
