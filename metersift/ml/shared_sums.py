"""All-reduce summation across the tasks of a barrier stage, using a shared directory.

``BarrierTaskContext.allGather`` takes a second per call and goes through the driver, so it is only used for setup.
"""

import time
import uuid

import numpy as np
from pyarrow.fs import FileSystem, FileType
from pyspark import BarrierTaskContext

# Maximum number of children per task in the reduction tree.
FAN_IN = 4

# Spark aborts all tasks in the stage when one fails, so this timeout only guards against an unshared directory.
MAX_WAIT_SECONDS = 600


class AllReduce:
    """File-based all-reduce. Every task in the stage must create an instance.

    Participating tasks must then call :meth:`total` the same number of times, with arrays of the same shape.
    """

    def __init__(self, uri: str, is_participant: bool):
        context = BarrierTaskContext.get()
        participant_id = uuid.uuid4().hex if is_participant else ""
        gathered_ids = context.allGather(participant_id)
        participants = list(filter(None, gathered_ids))
        self._rank = sum(map(bool, gathered_ids[: context.partitionId()]))
        self._size = len(participants)
        self._step = 0
        self._files, path = FileSystem.from_uri(uri)
        # A retried stage gets a new directory, so it never reads stale sums from an earlier attempt.
        self._folder = f"{path}/{participants[0]}"
        self._files.create_dir(self._folder)

    @property
    def is_first(self) -> bool:
        """Whether this task has rank 0, meaning no task with a lower partition ID participates."""
        return self._rank == 0

    def total(self, partial_sum: np.ndarray) -> np.ndarray:
        """Return the element-wise sum of the float64 arrays from all participating tasks."""
        for child_rank in range(self._size)[FAN_IN * self._rank + 1 :][:FAN_IN]:
            partial_sum = partial_sum + self._read(child_rank).reshape(
                partial_sum.shape
            )
        path = self._path(self._step, self._rank)
        with self._files.open_output_stream(f"{path}.part") as file:
            file.write(partial_sum.astype("<f8", copy=False).tobytes())
        self._files.move(f"{path}.part", path)
        global_sum = (
            self._read(0).reshape(partial_sum.shape) if self._rank else partial_sum
        )
        # All participants have reached this step, so the previous step's file is safe to delete.
        if self._step:
            self._files.delete_file(self._path(self._step - 1, self._rank))
        self._step += 1
        return global_sum

    def _path(self, step: int, rank: int) -> str:
        return f"{self._folder}/{step}-{rank}"

    def _read(self, rank: int) -> np.ndarray:
        path = self._path(self._step, rank)
        start_time = time.monotonic()
        while self._files.get_file_info(path).type == FileType.NotFound:
            elapsed = time.monotonic() - start_time
            if elapsed > MAX_WAIT_SECONDS:
                raise TimeoutError(
                    f"{path} did not appear; all executors must share spark.checkpoint.dir"
                )
            time.sleep(min(0.0002 + elapsed / 20, 1))
        with self._files.open_input_file(path) as file:
            return np.frombuffer(file.read(), "<f8")
