"""Process definitions: steps made up of task sets, executed in declaration order."""

from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import Any, Protocol, Self

from pyspark import inheritable_thread_target

from loadwright.codes import Stage
from loadwright.errors import LoadError
from loadwright.plans.run import Run
from loadwright.plans.sql_text import Variables
from loadwright.plans.warehouse import Warehouse

PARALLEL_TASKS = 8


class Executable(Protocol):
    def execute(self, run: Run, prefix: str = "") -> None:
        """Execute within ``run``, prepending ``prefix`` to the logged task names."""


@dataclass(frozen=True)
class TaskSet:
    """A group of flows or statements. If ``parallel`` is set, they are submitted to Spark concurrently."""

    name: str
    tasks: Sequence[Executable]
    parallel: bool = False

    def execute(self, run: Run, prefix: str = "") -> None:
        def execute_task(task: Executable) -> None:
            task.execute(run, f"{prefix}{self.name}_")

        if not self.parallel:
            for task in self.tasks:
                execute_task(task)
            return
        thread_target = inheritable_thread_target(run.warehouse.spark)(execute_task)
        with ThreadPoolExecutor(PARALLEL_TASKS) as pool:
            for future in [pool.submit(thread_target, task) for task in self.tasks]:
                future.result()


@dataclass(frozen=True)
class Step:
    """Task sets and variable captures that belong to one stage. Tasks are logged as ``<step>_<set>_<task>``."""

    step_id: int
    name: str
    work: Sequence[Executable]
    stage: int = Stage.STAGING

    def execute(self, run: Run, prefix: str = "") -> None:
        for executable in self.work:
            executable.execute(run, f"{prefix}{self.name}_")


@dataclass(frozen=True)
class Process:
    """An ordered sequence of steps and other executables.

    ``variables`` holds initial values. Items in ``work`` that are not steps always run in their declared position,
    regardless of which steps are selected.
    """

    name: str
    work: Sequence[Executable]
    variables: Variables = field(default_factory=dict)

    @property
    def steps(self) -> list[Step]:
        return [step for step in self.work if isinstance(step, Step)]

    def only(self, step_ids: Collection[int]) -> Self:
        selected = [
            item
            for item in self.work
            if not isinstance(item, Step) or item.step_id in step_ids
        ]
        return replace(self, work=selected)

    def stage(self, name: str) -> Self:
        """Return a copy limited to the steps of one warehouse layer. ``name`` is case-insensitive."""
        return self.only(
            {step.step_id for step in self.steps if step.stage == Stage.named(name)}
        )

    def starting_at(self, step_id: int) -> Self:
        """Return a copy limited to steps in the given step's stage with ID >= ``step_id``, in declaration order."""
        stage = next(
            (step.stage for step in self.steps if step.step_id == step_id), None
        )
        if stage is None:
            raise LoadError(f"process {self.name} has no step {step_id}")
        return self.only(
            {
                step.step_id
                for step in self.steps
                if step.stage == stage and step.step_id >= step_id
            }
        )

    def run(
        self,
        warehouse: Warehouse,
        variables: Variables | None = None,
        **run_options: Any,
    ) -> Run:
        """Execute the process as a single audited :class:`Run` and return that run."""
        run = Run(
            warehouse,
            self.name,
            variables={**self.variables, **(variables or {})},
            **run_options,
        )
        with run:
            for executable in self.work:
                executable.execute(run)
        return run


def run_tasks(
    warehouse: Warehouse,
    name: str,
    *tasks: Executable,
    variables: Variables | None = None,
) -> Run:
    """Execute tasks sequentially as a single audited run, without wrapping them in steps or task sets."""
    return Process(name, tasks).run(warehouse, variables)
