"""Clean and enrich order lines incrementally, each arriving row emitted once.

The batch job's dedup and fences cover all history; a stream cannot keep all
history in state.  This stream therefore bounds both:

* duplicates are dropped among rows that land within ``dedup_window`` of each
  other (``dropDuplicatesWithinWatermark`` on the time a batch takes them
  in, as files may carry any date), so the dedup state holds only that window;
* clipping uses a fixed :class:`~ordersmith.operators.outliers.FenceTable`,
  computed beforehand from the history (for example the raw table), so each
  row is clipped the moment it arrives and never revised.

Exact repeats are already dropped inside each parsing chunk, so a row copied
across much of the input reaches the dedup's shuffle at most once per chunk.
Every other step is a per-row projection or filter.  Rows are appended once
to the sink; the checkpoint makes that exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersmith.operators import cleaning
from ordersmith.operators.outliers import FenceTable
from ordersmith.plans.enrich_job import enrich_clean
from ordersmith.sources.landed import bind_by_header, parse_records
from ordersmith.spec import RETAIL, RetailSpec


def incremental_enriched(landed_stream: DataFrame, fences: FenceTable, spec: RetailSpec = RETAIL,
                         dedup_window: str = "1 day", encoding: str = "ISO-8859-1") -> DataFrame:
    """Enriched rows of a stream of landed files, with windowed dedup and fixed fences."""
    records = parse_records(landed_stream, encoding, drop_repeats=True)
    bound = bind_by_header(records, spec.columns).withColumn("arrived_at", F.current_timestamp())
    deduped = (
        bound.withWatermark("arrived_at", dedup_window)
        .dropDuplicatesWithinWatermark(list(spec.columns))
        .select(*spec.columns)
    )
    # Deduplicated rows are distinct rows with one copy each: the batch
    # clean step applies as is, parsing every value once.
    clean = cleaning.clean_distinct(deduped.withColumn(cleaning.COPIES, F.lit(1)), spec)
    return enrich_clean(clean, fences, spec)


def start_incremental(landed_stream: DataFrame, fences: FenceTable, output_path: str, checkpoint_path: str,
                      spec: RetailSpec = RETAIL, dedup_window: str = "1 day",
                      encoding: str = "ISO-8859-1", trigger: dict | None = None) -> StreamingQuery:
    """Append the enriched rows of each arrival to a Parquet table."""
    return (
        incremental_enriched(landed_stream, fences, spec, dedup_window, encoding)
        .writeStream.format("parquet").option("checkpointLocation", checkpoint_path).outputMode("append")
        .trigger(**(trigger or {"availableNow": True})).start(output_path)
    )
