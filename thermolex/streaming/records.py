"""New record highs of each city, reported while loads arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from thermolex.plans.analytics import CITY
from thermolex.plans.readings import typed_rows
from thermolex.sources.tables import CITY_TEMPS_SCHEMA
from thermolex.streaming.sources import landing_stream, start

# A load's time is kept as text: it sorts like the time itself and no time zone moves it.
RECORD_SCHEMA = "country string, state string, city string, load string, temp double, previous double"
# A city's newest load, its highest temperature so far, and the highest of all loads before.
STATE_SCHEMA = "load string, highest double, previous double"


def _higher(a: float | None, b: float | None) -> float | None:
    return max((x for x in (a, b) if x is not None), default=None)


def update_record(
    city: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """The city's loads in these rows that set a record.

    A load may come in pieces: if a later piece holds a higher temperature, the load is
    reported again with that one. A load that comes after a newer one sets no record, but
    counts for those that follow.
    """
    newest, highest, previous = state.get if state.exists else (None, None, None)
    loads: dict[str, float] = {}
    for chunk in chunks:
        for load, temp in chunk.groupby("load")["temp"].max().items():
            loads[load] = _higher(loads.get(load), float(temp))
    records = []
    for load in sorted(loads):
        if newest is not None and load < newest:
            previous = _higher(previous, loads[load])
            continue
        if load == newest:
            highest = _higher(highest, loads[load])
        else:
            newest, highest, previous = load, loads[load], _higher(previous, highest)
        if previous is None or highest > previous:
            records.append((*city, load, highest, previous))
    state.update((newest, highest, previous))
    frame = pd.DataFrame(records, columns=[*CITY, "load", "temp", "previous"])
    yield frame.astype({"temp": float, "previous": float})


def start_record_highs_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Reports each load that brings a city a new record high as readings files land in
    order of loading.

    A city's state is three values. Each batch writes its records to its own folder
    ``batch_id=<id>``, overwritten if the batch is replayed, so a stop at any point neither
    loses nor repeats a record; :func:`read_record_highs` puts them together.
    """
    typed = typed_rows(landing_stream(spark, source, CITY_TEMPS_SCHEMA, files_per_trigger))
    present = typed.where(~F.col("missing")).select(*CITY, F.col("loaded_at").cast("string").alias("load"), "temp")
    records = present.groupBy(*CITY).applyInPandasWithState(
        update_record, RECORD_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    writer = records.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    return start(writer, available_now)


def read_record_highs(spark: SparkSession, table_dir: str) -> DataFrame:
    """``country, state, city, loaded_at, temp, previous``: one row per load that set a
    record; ``previous`` is the record before it, null for a city's first load."""
    reported = spark.read.schema(RECORD_SCHEMA).parquet(table_dir)
    # Pieces of a load report it again with a higher temperature: the highest is final.
    final = reported.groupBy(*CITY, "load").agg(F.max("temp").alias("temp"), F.max("previous").alias("previous"))
    return final.select(*CITY, F.col("load").cast("timestamp_ntz").alias("loaded_at"), "temp", "previous")
