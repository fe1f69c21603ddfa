"""Full refresh: land the published files, load the raw and trusted layers, and rebuild the five reports."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from meterhouse.functions.file_names import ALL_MONTHS
from meterhouse.plans.loads.files import published_in
from meterhouse.plans.loads.refined import rebuild_reports
from meterhouse.plans.reports.days import REPORT_DAY
from meterhouse.session import local_frame, run_together
from meterhouse.sources.inputs import read_input
from meterhouse.sources.landing import monthly_files
from meterhouse.trips.validity import DEFAULT_LIMITS, Limits
from meterhouse.warehouse.downloads import Patience, url_publisher, download
from meterhouse.warehouse.ingest import ingest
from meterhouse.warehouse.layer import require_loaded
from meterhouse.warehouse.layout import Location, Warehouse
from meterhouse.warehouse.refined import DAILY_SERIES
from meterhouse.warehouse.trusted import finalize

logger = logging.getLogger(__name__)

_REFRESH_COLUMNS = {"refresh_no": "int", "finished": "boolean", "settings": "string"}


def refresh(
    warehouse: Warehouse,
    published_files: DataFrame,
    source: str,
    limits: Limits,
    day: date | None = None,
    *,
    needs_every_file: bool = False,
) -> DataFrame:
    """Rebuild a warehouse from a listing of published files and return the stored daily report.

    A new run truncates both layers but keeps the landed files. If the last run is incomplete and had the
    same ``source`` description and limits, it is resumed instead. ``day`` is the date of the activity
    report and defaults to ``REPORT_DAY`` in the year being loaded. With ``needs_every_file``, an unreadable
    file fails the run before any report is overwritten.
    """
    spark = warehouse.spark
    settings = f"{source}, {limits}"
    history = warehouse.table("audit/refreshes", _REFRESH_COLUMNS)
    last_run = history.read().orderBy(desc("refresh_no"), desc("finished")).first()
    if last_run and not last_run.finished and last_run.settings == settings:
        refresh_no = last_run.refresh_no
        logger.info("Resuming refresh %d of %s", refresh_no, warehouse.location)
    else:
        refresh_no = last_run.refresh_no + 1 if last_run else 1
        warehouse.trusted.clear()
        warehouse.raw.clear()
        history.append(
            local_frame(spark, _REFRESH_COLUMNS, [(refresh_no, False, settings)])
        )

    require_loaded(ingest(warehouse, published_files, limits))
    if needs_every_file:
        require_loaded(warehouse.raw.unfinished(warehouse.raw.journal.read()))
    day = day or REPORT_DAY.replace(year=limits.year)
    run_together(
        spark, [lambda: finalize(warehouse), lambda: rebuild_reports(warehouse, day)]
    )
    warehouse.raw.entry.register()

    history.append(local_frame(spark, _REFRESH_COLUMNS, [(refresh_no, True, settings)]))
    return warehouse.report(DAILY_SERIES).table.read().orderBy("pickup_date")


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    months: Sequence[int] | None = None,
    day: date | None = None,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run a full refresh from the ``published_files`` table and return the stored daily report.

    ``year`` overrides ``limits.year``. If ``months`` is omitted, every file is loaded, since a file named
    for another year may contain late-arriving trips for this one. Unreadable files are skipped, with the
    reason recorded in ``audit/raw_loads``.
    """
    limits = replace(limits, year=year or limits.year)
    if months is None:
        published_files = read_input(spark, data_dir, "published_files")
    else:
        published_files = published_in(spark, data_dir, limits.year, months)
    source = f"{data_dir}, months {months and sorted(months)}"
    return refresh(Warehouse.at(spark, location), published_files, source, limits, day)


def refresh_from_publisher(
    spark: SparkSession,
    base_url: str,
    *,
    months: Sequence[int] = ALL_MONTHS,
    day: date | None = None,
    location: Location = None,
    limits: Limits = DEFAULT_LIMITS,
    patience: Patience = Patience(),
) -> DataFrame:
    """Run a full refresh, with the executors downloading one file per month from ``base_url``.

    Failed downloads are retried according to ``patience`` (twice by default). If a month is still missing,
    the run fails before any table is modified.
    """
    files = monthly_files(spark, limits.year, months)
    publisher = url_publisher(base_url)
    warehouse = Warehouse.at(spark, location)
    download(warehouse, files, publisher, patience)
    source = f"{base_url}, months {sorted(months)}"
    return refresh(
        warehouse, publisher(files), source, limits, day, needs_every_file=True
    )
