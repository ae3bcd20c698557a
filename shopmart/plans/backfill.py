"""Resumable backfill over a range of execution dates."""

import hashlib
import logging
from collections import defaultdict
from collections.abc import Callable
from datetime import date

from shopmart.plans.ingest import load_files
from shopmart.plans.transform import (
    build_marts,
    build_staging,
    check_marts,
    report_row_counts,
)
from shopmart.schemas import ENTITIES
from shopmart.sources.files import Location
from shopmart.sources.landing import list_landing_files
from shopmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def backfill(
    first: date,
    last: date,
    landing: Location,
    warehouse: Warehouse,
    dates_per_step: int = 31,
    after_step: Callable[[str], None] = lambda step: log.info(
        "Finished a %s step", step
    ),
) -> None:
    """Load the landing files for all dates from `first` to `last`, then rebuild the warehouse.

    Each loaded date has a checkpoint with a fingerprint of its landing and raw files. A restart
    skips a date only if both are unchanged, so any other load of it invalidates the checkpoint.
    Staging built by an interrupted run is likewise reused if no raw or staging file has changed.
    `after_step` is called once a "load", "staging" or "marts" step has been persisted.
    """
    warehouse.create_tables()
    versions = landing.file_versions()
    files_by_date = defaultdict(list)
    for file in list_landing_files(landing, first, last):
        files_by_date[file.execution_date].append(file)

    def fingerprint(day: date) -> str:
        landing_files = [
            (file.name, versions.get(file.name)) for file in files_by_date[day]
        ]
        partitions = (warehouse.raw_table(entity).partition(day) for entity in ENTITIES)
        raw_files = [partition.file_names() for partition in partitions]
        return hashlib.sha256(repr((landing_files, raw_files)).encode()).hexdigest()

    def get_checkpoint(day: date) -> Location:
        return warehouse.location / "receipts" / str(day)

    def is_loaded(day: date) -> bool:
        return get_checkpoint(day).exists() and get_checkpoint(
            day
        ).read_text() == fingerprint(day)

    pending_dates = [day for day in sorted(files_by_date) if not is_loaded(day)]
    for start in range(0, len(pending_dates), dates_per_step):
        batch_dates = pending_dates[start : start + dates_per_step]
        load_files(
            [file for day in batch_dates for file in files_by_date[day]], warehouse
        )
        for day in batch_dates:
            get_checkpoint(day).replace_text(fingerprint(day))
        after_step("load")

    staging_checkpoint = warehouse.location / "receipts" / "staging" / "files"
    if not (
        staging_checkpoint.exists()
        and staging_checkpoint.read_text() == warehouse.staging_fingerprint()
    ):
        build_staging(warehouse)
        staging_checkpoint.replace_text(warehouse.staging_fingerprint())
    after_step("staging")
    run_date = warehouse.latest_load()
    build_marts(warehouse, run_date)
    after_step("marts")
    report_row_counts(warehouse)
    check_marts(warehouse, run_date)
    staging_checkpoint.replace_text("")
