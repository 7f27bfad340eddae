"""Cached vendor digests, so nightly runs avoid re-ranking each vendor's full history."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhawk.operators.joins import join_lookup
from tallyhawk.operators.vendor_history import (
    build_vendor_digests,
    filter_history_by_vendors,
    compute_vendor_checksums,
)
from tallyhawk.sources.key_ranges import KeyedTable
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore
from tallyhawk.sources.upserts import upsert

log = logging.getLogger(__name__)

DIGESTS = "digests"


@dataclass(frozen=True)
class Digests:
    """The `current` vendor digests, in the format `attach_vendor_history` expects, and any that are still `unsaved`."""

    store: TableStore
    current: DataFrame
    unsaved: DataFrame | None

    def save(self) -> None:
        """Upsert and commit the newly computed digests for later runs. Safe to run while they are being read."""
        if self.unsaved is not None:
            upsert(self.store, DIGESTS, self.unsaved, ["vendor"], key="vendor")
            self.store.commit()


def refresh_digests(history: DataFrame, invoices: DataFrame, store_dir: str) -> Digests:
    """Return digests for the vendors in `invoices`, reusing cached digests that are still valid.

    Each digest stores a checksum of its source rows. A single scan of the history, shuffling only partial aggregates,
    detects vendors with inserted, deleted or updated invoices. Only their digests are recomputed and only their key
    ranges are rewritten, so the history may come from any source and change arbitrarily.
    """
    store = TableStore(history.sparkSession, store_dir)
    vendor_history = filter_history_by_vendors(history, invoices)
    if DIGESTS not in store:
        new_digests = materialize(build_vendor_digests(vendor_history))
        return Digests(store, new_digests, new_digests)

    checksums = materialize(compute_vendor_checksums(vendor_history))
    valid_digests = (
        KeyedTable(store, DIGESTS, "vendor")
        .rows_for(checksums)
        .join(checksums, checksums.columns, "left_semi")
    )
    stale_vendors = materialize(
        checksums.join(valid_digests, "vendor", "left_anti").select("vendor")
    )
    n_stale = stale_vendors.count()
    log.info("%d vendors in %s need a new digest", n_stale, store_dir)
    if not n_stale:
        return Digests(store, valid_digests, None)
    new_digests = materialize(
        build_vendor_digests(
            join_lookup(history, stale_vendors, ["vendor"], "left_semi")
        )
    )
    return Digests(store, valid_digests.unionByName(new_digests), new_digests)
