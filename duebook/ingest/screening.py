"""The first step of every load: parse the pages once and quarantine invalid data."""

import logging

from pyspark.sql import DataFrame

from duebook.ingest.records import validate_records, build_quarantine_rows
from duebook.schemas import QUARANTINE
from duebook.sources import Warehouse, materialize

log = logging.getLogger(__name__)


def validate_and_quarantine(
    pages: DataFrame, warehouse: Warehouse, *entities: str
) -> DataFrame:
    """Validate all records and overwrite the quarantine table with this load's rejected pages and records.

    The validation results are materialized and returned so that later steps do not parse the JSON again.
    """
    validated = materialize(validate_records(pages, *entities))
    rejected_count = warehouse.table(QUARANTINE).replace(
        build_quarantine_rows(validated), keep_if_empty=False
    )
    if rejected_count:
        log.warning(
            "quarantined %d pages and records in %s/%s",
            rejected_count,
            warehouse.root,
            QUARANTINE.name,
        )
    return validated
