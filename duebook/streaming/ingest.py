"""Streaming ingestion of raw pages into a staging table."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from duebook.ingest.normalize import get_latest_versions
from duebook.ingest.records import (
    TARGET_LAYOUTS,
    VERSION_COLUMNS,
    validate_records,
    build_quarantine_rows,
)
from duebook.schemas import PAGES, QUARANTINE
from duebook.sources import Warehouse
from duebook.streaming.sinks import Changelog, StreamingTable


class StreamingStagingTable(StreamingTable):
    """Upserts one entity's latest valid record per ID from a page stream and quarantines invalid records.

    Versions are ordered by fetch time rather than arrival time, so a late-arriving page never
    overwrites newer data.
    """

    def __init__(self, pages: DataFrame, entity: str, as_of: date, folder: str):
        super().__init__(folder)
        self._pages = pages
        self._entity = entity
        self._as_of = as_of
        layout = TARGET_LAYOUTS[entity]
        data_fields = tuple(
            field for field in layout.fields if field.name != layout.stamp
        )
        version_fields = (
            PAGES.field("page_id"),
            PAGES.field("fetched_at"),
            QUARANTINE.field("record_pos"),
        )
        warehouse = Warehouse(pages.sparkSession, folder)
        self._records = Changelog(
            warehouse.table(replace(layout, fields=data_fields + version_fields)),
            VERSION_COLUMNS,
        )
        self.quarantine = Changelog(warehouse.table(QUARANTINE), QUARANTINE.key)

    def read(self) -> DataFrame:
        return self._records.read().drop("record_pos")

    def _writer(self) -> DataStreamWriter:
        return validate_records(self._pages, self._entity).writeStream.foreachBatch(
            self._store
        )

    def _store(self, validated_df: DataFrame, batch_id: int) -> None:
        validated_df.persist()
        try:
            self._records.upsert(
                get_latest_versions(validated_df, self._entity, self._as_of), batch_id
            )
            self.quarantine.upsert(build_quarantine_rows(validated_df), batch_id)
        finally:
            validated_df.unpersist()
