"""Export files for CRM bulk uploads and log the upload results."""

import json
import uuid

from pyspark.sql import DataFrame

from tallybook.errors import NotFound
from tallybook.jobs.sync import get_ledger_records
from tallybook.operators import crm_sync
from tallybook.operators.crm_bulk import parse_upload_outcomes
from tallybook.periods import Period
from tallybook.sources.crm_files import UPLOAD_LIMIT_BYTES, write_upload_files
from tallybook.sources.files import HadoopFileSystem
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import CRM_SYNC_LOG
from tallybook.sources.warehouse import Snapshot, Warehouse


def log_bulk_results(warehouse: Warehouse, bulk_jobs: DataFrame) -> Snapshot:
    """Merge the results of completed bulk uploads into the sync log, keeping the latest outcome per record."""
    base = warehouse.snapshot()
    updates = crm_sync.get_sync_log_updates(
        parse_upload_outcomes(bulk_jobs), base.read(CRM_SYNC_LOG)
    )
    return warehouse.commit(base, add={CRM_SYNC_LOG: updates})


def export_period_files(
    warehouse: Warehouse, period: Period, max_bytes: int = UPLOAD_LIMIT_BYTES
) -> str:
    """Write the upload files for a closed period and return their directory.

    Uploaders locate the files through the period's manifest, ``exports/<period>.json``, which points to the
    latest complete export. Files from earlier exports are retained so that in-progress uploads can finish.
    """
    tables = warehouse.snapshot()
    close = tables.calendar().close_of(period)
    export_dir = f"{warehouse.root}/export_files/{uuid.uuid4().hex}"
    write_upload_files(
        materialize(get_ledger_records(tables, [period])), export_dir, max_bytes
    )
    manifest = {
        "billing_period": str(close.period),
        "version": tables.version,
        "folder": export_dir,
    }
    HadoopFileSystem(tables.spark, tables.root).write_text(
        _manifest_path(tables, period), json.dumps(manifest)
    )
    return export_dir


def get_current_export_dir(tables: Snapshot, period: Period) -> str:
    """Return the export directory recorded in the period's manifest."""
    fs = HadoopFileSystem(tables.spark, tables.root)
    manifest_path = _manifest_path(tables, period)
    if not fs.exists(manifest_path):
        raise NotFound(f"{period} has not been exported")
    return json.loads(fs.read_text(manifest_path))["folder"]


def _manifest_path(tables: Snapshot, period: Period) -> str:
    return f"{tables.root}/exports/{period}.json"
