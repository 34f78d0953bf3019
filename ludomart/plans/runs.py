"""Lease-based locking that allows one active run per warehouse, and retries within a run."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event, RLock, Thread

from ludomart.sources.files import Journal
from ludomart.sources.scratch import working_copies
from ludomart.sources.table import Warehouse

logger = logging.getLogger(__name__)

LEASE_SECONDS = 15 * 60


class RunInProgressError(RuntimeError):
    """Raised when another run is modifying the warehouse."""


@dataclass(frozen=True)
class RetryPolicy:
    """The retry count and delay between attempts for a failed table update."""

    retries: int = 3
    pause_seconds: float = 10

    def run(self, operation_name: str, operation: Callable[[], None]) -> None:
        """Call ``operation`` until it succeeds, raising the last error once retries are exhausted."""
        for retries_left in range(self.retries, 0, -1):
            try:
                return operation()
            except RunInProgressError:
                raise
            except Exception:
                logger.warning(
                    "%s failed; %d more tries",
                    operation_name,
                    retries_left,
                    exc_info=True,
                )
                time.sleep(self.pause_seconds)
        return operation()


DEFAULT_RETRY_POLICY = RetryPolicy()


class _Lease:
    """An exclusive lease on a warehouse, acquired by writing the next record in its run journal."""

    def __init__(self, warehouse: Warehouse, seconds: float) -> None:
        self._journal = Journal(warehouse.spark, f"{warehouse.path}/_runs")
        self._seconds = seconds
        self._lock = RLock()
        self._record_number = self._journal.last_number()
        last_record = (
            self._journal.read(self._record_number)
            if self._record_number
            else {"run": 0, "state": None}
        )
        if last_record["state"] == "running" and last_record["expires"] > time.time():
            raise RunInProgressError(
                f"run {last_record['run']} is still changing {warehouse.path}"
            )
        self.run = last_record["run"] + 1
        self.record("running")

    def record(self, state: str) -> None:
        with self._lock:
            record = {
                "run": self.run,
                "state": state,
                "expires": time.time() + self._seconds,
            }
            try:
                self._journal.write(self._record_number + 1, record)
            except FileExistsError as error:
                raise RunInProgressError(
                    "another run has taken over the warehouse"
                ) from error
            self._record_number, self._expires = (
                self._record_number + 1,
                record["expires"],
            )

    def confirm(self) -> None:
        """Ensure the lease is still held with enough time left to commit, or raise :class:`RunInProgressError`."""
        with self._lock:
            if (
                self._journal.last_number() != self._record_number
                or self._expires < time.time() + self._seconds / 3
            ):
                self.record("running")

    def renew_until(self, stop_event: Event) -> None:
        while not stop_event.wait(self._seconds / 3):
            try:
                self.record("running")
            except Exception:
                logger.warning(
                    "the claim of run %d could not be renewed", self.run, exc_info=True
                )


@contextmanager
def exclusive_run(
    warehouse: Warehouse, lease_seconds: float = LEASE_SECONDS
) -> Iterator[int]:
    """Acquire the warehouse lease and yield the run number, or raise :class:`RunInProgressError`.

    The lease is renewed in the background and verified before every commit, so a run that has lost it
    cannot modify any table. A killed run's lease expires automatically. Scratch data is removed on exit.
    """
    lease = _Lease(warehouse, lease_seconds)
    stop_event = Event()
    heartbeat_thread = Thread(target=lease.renew_until, args=(stop_event,), daemon=True)
    heartbeat_thread.start()
    warehouse.authorship.guards.append(lease.confirm)
    final_state = "failed"
    try:
        with working_copies(warehouse.spark):
            yield lease.run
        final_state = "finished"
    finally:
        warehouse.authorship.guards.remove(lease.confirm)
        stop_event.set()
        heartbeat_thread.join()
        lease.record(final_state)
