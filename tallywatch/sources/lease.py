"""Lease-based locking that prevents concurrent runs from writing to the same output directory."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from tallywatch.errors import RunInProgressError
from tallywatch.sources.locations import Location, TemporaryLocation

LEASE_SECONDS = 120.0
_RENEWALS_PER_LEASE = 6


@contextmanager
def exclusive_run(
    folder: Location, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold an exclusive lease on ``folder`` within the block, or raise :class:`RunInProgressError`.

    Each run writes its lease file before checking for others, so if two runs start concurrently,
    at least one detects the conflict. A heartbeat thread renews the lease while the run is active.
    A killed run's lease expires and is ignored, so stale locks need no manual cleanup.
    """
    leases_dir = folder / "leases"
    own_lease = TemporaryLocation(leases_dir)
    app_id = folder.spark.sparkContext.applicationId
    own_lease.write_text(app_id)
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / _RENEWALS_PER_LEASE):
            own_lease.write_text(app_id)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        expiry_cutoff = own_lease.modified_at() - lease_seconds
        for lease in leases_dir.children():
            if (
                lease.name != own_lease.name
                and (lease.modified_at() or 0) > expiry_cutoff
            ):
                raise RunInProgressError(
                    f"another run is using {folder}; if it was killed, its lease {lease.name} "
                    f"expires within {lease_seconds:.0f} seconds"
                )
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        own_lease.remove()
