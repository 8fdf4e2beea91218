"""Jobs as steps with a stored status, so that a restarted run goes on where the last one stopped."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from lakemark.operators.fs import ControlLog

DONE, FAILED, SKIPPED = "done", "failed", "skipped"


@dataclass(frozen=True)
class Step:
    """One unit of work; ``action`` returns the rows it gives, ``needs`` names the steps it builds on."""

    stage: str
    item: str
    action: Callable[[], int]
    needs: tuple[tuple[str, str], ...] = ()

    @property
    def key(self) -> tuple[str, str]:
        return self.stage, self.item


class StepStatus(NamedTuple):
    """What became of a step in one attempt; ``rows`` only when it is done, ``detail`` only when it failed."""

    attempt: int
    stage: str
    item: str
    status: str
    rows: int | None = None
    detail: str | None = None


class RunFailed(RuntimeError):
    """Raised at the end of an attempt in which a step failed."""


class RunLog:
    """The stored statuses of one run and its attempts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._control = ControlLog(spark, folder)

    def statuses(self) -> list[StepStatus]:
        return [StepStatus(**record) for record in self._control.read()]

    def attempt(self, steps: list[Step]) -> list[StepStatus]:
        """Run the steps that no earlier attempt finished, in order; returns their statuses.

        Each status is stored as its step ends.  Steps that need a step which
        isn't done are skipped; all others run, and only then does a failure
        fail the attempt.  When every step is done already, nothing runs.
        """
        stored = self.statuses()
        done = {(s.stage, s.item) for s in stored if s.status == DONE}
        number = max((s.attempt for s in stored), default=0) + 1
        found = []
        for step in steps:
            if step.key in done:
                continue
            if not done.issuperset(step.needs):
                status = StepStatus(number, *step.key, SKIPPED)
            else:
                try:
                    status = StepStatus(number, *step.key, DONE, int(step.action()))
                    done.add(step.key)
                except Exception as error:
                    status = StepStatus(number, *step.key, FAILED, detail=f"{type(error).__name__}: {error}")
            self._control.append([status._asdict()], f"{number:06d}-{len(found):06d}")
            found.append(status)
        failures = [f"{s.stage} {s.item}: {s.detail}" for s in found if s.status == FAILED]
        if failures:
            raise RunFailed(f"attempt {number}: {len(failures)} step(s) failed: {failures}")
        return found
