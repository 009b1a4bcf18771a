"""Single-writer warehouse lock, implemented as a short lease renewed by a heartbeat.

A live job holds the lock for as long as it runs, and a killed job blocks others for at most a minute.
"""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError

from lanebook.sources.storage import StoragePath

log = logging.getLogger(__name__)

LEASE_SECONDS = 60
_RENEWALS_PER_LEASE = 6


class WarehouseBusy(RuntimeError):
    """Raised when another job is, or may be, writing to the warehouse."""


class _Lease:
    """A lease backed by a file that is rewritten on each heartbeat. An expired lease is never renewed."""

    def __init__(self, file: StoragePath, seconds: float):
        self.file = file
        self.seconds = seconds
        self.expires = time.monotonic() + seconds
        self.released = threading.Event()
        file.touch()

    def has_run_out(self) -> bool:
        return time.monotonic() > self.expires

    def keep_alive(self) -> None:
        while (
            not self.released.wait(self.seconds / _RENEWALS_PER_LEASE)
            and not self.has_run_out()
        ):
            renewal_start = time.monotonic()
            try:
                self.file.touch()
            except Py4JError:
                log.warning("could not renew %s", self.file.uri, exc_info=True)
                continue
            if not self.has_run_out():
                self.expires = renewal_start + self.seconds


_current_lease: ContextVar[_Lease | None] = ContextVar("held_lease", default=None)


@contextmanager
def claim(claims: StoragePath, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Acquire an exclusive lock in the ``claims`` directory, or raise ``WarehouseBusy`` immediately.

    Each job writes its lease file before checking for others, so two concurrent attempts may both fail but can
    never both succeed. Lease ages are measured with the storage system's clock.
    """
    with claims.temporary_folder("claim") as lease_dir:
        # Object stores track modification times for files only, not for directories.
        lease = _Lease(lease_dir / "application", lease_seconds)
        if (
            claims.count_changed_since(
                lease.file.changed_at() - lease_seconds, "*/application"
            )
            > 1
        ):
            raise WarehouseBusy(f"another job holds a claim in {claims.uri}")
        heartbeat = threading.Thread(target=lease.keep_alive, daemon=True)
        heartbeat.start()
        token = _current_lease.set(lease)
        try:
            yield
        finally:
            _current_lease.reset(token)
            lease.released.set()
            heartbeat.join()


def check_lease() -> None:
    """Raise ``WarehouseBusy`` if this job's lease has expired, for example while its process was paused."""
    lease = _current_lease.get()
    if lease and lease.has_run_out():
        raise WarehouseBusy(
            f"the lease {lease.file.uri} ran out, so another job may have taken over"
        )
