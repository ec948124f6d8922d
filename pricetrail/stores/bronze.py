"""Bronze layer: the append-only table of raw API responses, and a quarantine for invalid lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, expr, isnull

from pricetrail.operators.ordering import number_rows, compute_value_positions
from pricetrail.operators.sizing import is_large_and_clustered
from pricetrail.sources import landing
from pricetrail.sources.marketplace import REQUEST_COLUMNS
from pricetrail.sources.table import (
    Table,
    build_partition_filter,
    build_start_date_filter,
)
from pricetrail.workspace import held

LINE = ["file_name", "line_no"]

_RESPONSES_SCHEMA = """id bigint, run_id string, snapshot_date date, endpoint string, path string, params string,
    status int, product_id string, fetched_at timestamp, payload string, loaded_at timestamp,
    file_name string, line_no int, payload_name string"""
_QUARANTINE_SCHEMA = "file_name string, line_no int, reason string, line_text string"


class BronzeStore:
    """Storage for raw responses, quarantined lines and the list of loaded files.

    Ids increase by load, file name and line number, so the later record wins ties on ``fetched_at``.
    The responses table's ``mark`` is a high-water mark: the highest id that may be in use.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark, f"{folder}/api_responses", ["snapshot_date"], _RESPONSES_SCHEMA
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantined_lines", schema=_QUARANTINE_SCHEMA
        )
        self.loaded_files = Table(
            spark, f"{folder}/loaded_files", schema=landing.FILES_SCHEMA
        )

    def responses(self, since: date = date.min) -> DataFrame:
        return self.table.read(build_start_date_filter("snapshot_date", since))

    def adopt(self, responses: DataFrame) -> None:
        """Bootstrap bronze from existing responses. Does nothing if the table already exists."""
        if not self.table.exists():
            max_id = responses.agg(F.max("id")).first()[0] or 0
            aligned = self.responses().unionByName(responses, allowMissingColumns=True)
            self.table.append(
                aligned,
                mark=str(max_id),
                clustered=is_large_and_clustered(responses, ["snapshot_date"]),
            )

    def add(self, responses: DataFrame) -> None:
        """Append a run's responses, skipping requests already stored for the same run."""
        join_keys = ["run_id", *REQUEST_COLUMNS]
        existing = self.table.read(build_partition_filter(responses, "snapshot_date"))
        row_numbers = number_rows(
            responses.select(*join_keys).join(existing, join_keys, "left_anti"),
            join_keys,
        )
        self._append(
            responses.join(row_numbers, join_keys), col("row_no"), row_numbers.count()
        )

    def new_files(self, folder: str) -> DataFrame:
        """Return the files in a landing folder that are new or have changed since they were loaded."""
        files = landing.list_files(self.table.spark, folder)
        return files.join(self.loaded_files.read(), files.columns, "left_anti")

    def ingest(self, lines: DataFrame) -> None:
        """Parse and load landing lines, quarantining invalid ones and skipping those already stored."""
        with held(landing.parse_lines(lines)) as parsed:
            self.load(parsed)

    def load(self, parsed: DataFrame) -> None:
        """Like :meth:`ingest`, for lines that are already parsed and cached. Only the last pass reads payloads."""
        rejected = parsed.filter("reason is not null").select(
            *LINE, "reason", "line_text"
        )
        rejected = rejected.join(self.quarantine.read(), LINE, "left_anti")
        if not rejected.isEmpty():
            self.quarantine.append(rejected)

        valid = parsed.filter("reason is null")
        # A redelivered line keeps its snapshot date, so only those partitions need checking for duplicates.
        existing = self.table.read(build_partition_filter(valid, "snapshot_date"))
        new_lines = valid.join(existing, LINE, "left_anti")
        line_spans = new_lines.groupBy("file_name").agg(
            F.min("line_no").alias("first_line"),
            expr("1L + max(line_no) - min(line_no) as span"),
        )
        file_offsets = line_spans.join(
            compute_value_positions(line_spans, "file_name", weight="span"), "file_name"
        )
        id_offset = expr("rows_below + 1 + line_no - first_line")
        self._append(
            new_lines.join(file_offsets, "file_name"),
            id_offset,
            line_spans.agg(F.sum("span")).first()[0],
        )

    def landed_records(self) -> DataFrame:
        """Return the responses loaded from landing files, with their source file and line number."""
        columns = [
            name
            for name in self.responses().columns
            if name not in (*LINE, "id", "loaded_at")
        ]
        return self.responses().filter("file_name is not null").select(*LINE, *columns)

    def file_accounts(self) -> DataFrame:
        """Return the loaded and quarantined line counts and the snapshot date range of each landing file."""
        lines = self.landed_records().select("file_name", "snapshot_date")
        lines = lines.unionByName(
            self.quarantine.read().select("file_name"), allowMissingColumns=True
        )
        return lines.groupBy("file_name").agg(
            count("snapshot_date").alias("loaded"),
            count_if(isnull("snapshot_date")).alias("quarantined"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )

    def _append(self, df: DataFrame, id_offset: Column, max_offset: int | None) -> None:
        """Append ``df`` with ids of the high-water mark plus ``id_offset``, which ranges from 1 to ``max_offset``."""
        if max_offset:
            max_id = int(self.table.version().mark or 0)
            empty = self.table.read(lambda partition: False)
            df = df.withColumns(
                {"id": max_id + id_offset, "loaded_at": current_timestamp()}
            )
            df = empty.unionByName(df, allowMissingColumns=True).select(*empty.columns)
            self.table.append(df, mark=str(max_id + max_offset))
