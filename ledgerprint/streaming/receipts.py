"""What a stream keeps about triggers it is done with: one small file each, found by name.

A later batch asks only for the triggers it has itself, so its work does not grow with
what the stream has done before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprint.sinks.files import publish
from ledgerprint.sources.files import named_contents


def _folder(output: str) -> str:
    # Readers of the output skip names that begin so.
    return f"{output.rstrip('/')}/_receipts"


def _file(trigger: Column) -> Column:
    digest = F.sha2(trigger.cast("binary"), 256)
    return F.concat(F.left(digest, F.lit(2)), F.lit("/"), digest)


def leave_receipts(rows: DataFrame, output: str, batch_id: int, folder: str) -> None:
    """Keep each row (one for each TRIGGER_FILE) as that trigger's receipt; ``folder`` is for passing tables."""
    kept = rows.select(_file(F.col("TRIGGER_FILE")).alias("REL_PATH"), F.to_json(F.struct(
        F.lit(batch_id).cast("long").alias("BATCH"), *rows.columns)).alias("CONTENT"))
    publish(kept, _folder(output), f"{folder}/receipts")


def find_receipts(triggers: DataFrame, output: str, fields: T.StructType) -> DataFrame:
    """BATCH and ``fields`` of the receipts of those ``triggers`` (TRIGGER_FILE) that have one."""
    read = T.StructType([T.StructField("BATCH", T.LongType()), *fields])
    files = named_contents(triggers.select(_file(F.col("TRIGGER_FILE")).alias("PATH")), _folder(output))
    return files.select(F.from_json(F.decode("BYTES", "UTF-8"), read).alias("_R")).select("_R.*")
