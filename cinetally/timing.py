"""Wall-clock timing for job steps."""

from __future__ import annotations

import logging
import time
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

logger = logging.getLogger(__name__)


class StepTiming(NamedTuple):
    step: str
    seconds: float


class Stopwatch:
    """Logs the duration of each completed step and retains the last 1,000 timings in ``steps``."""

    def __init__(self) -> None:
        self.steps: deque[StepTiming] = deque(maxlen=1_000)

    @contextmanager
    def measure(self, step: str) -> Iterator[None]:
        start_time = time.perf_counter()
        yield
        elapsed_seconds = time.perf_counter() - start_time
        self.steps.append(StepTiming(step, elapsed_seconds))
        logger.info("%s took %.2f s", step, elapsed_seconds)
