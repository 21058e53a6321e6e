"""Resumable pipeline that runs ingestion followed by calibration."""

import hashlib
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.plans.calibration.bias import correct_table
from hazemill.plans.ingest.combine import (
    DEFAULT_OPTIONS,
    IngestOptions,
    combined_path,
    prepare,
)
from hazemill.sources import files
from hazemill.sources.raw_lines import HIDDEN_FILES


def refresh_corrected(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    interim_folder: str,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Refresh the combined and corrected tables from the raw files.

    Each completed stage writes a success marker named with a hash of the options and its input and
    output fingerprints. A stage is skipped only if a matching marker exists, so a table is rebuilt
    if it was partially written or its input or options have changed.
    """
    combined = combined_path(processed_folder)
    corrected = f"{processed_folder}/corrected.parquet"
    ingest = partial(
        prepare, spark, raw_folder, processed_folder, interim_folder, options
    )
    calibrate = partial(
        correct_table, spark, combined, corrected, f"{interim_folder}/bias.csv"
    )

    def get_marker_path(*fingerprints: list | None) -> str:
        digest = hashlib.sha256(
            json.dumps([repr(options), *fingerprints]).encode()
        ).hexdigest()
        return f"{interim_folder}/finished/{digest}.json"

    for source, table, stage in (
        (raw_folder, combined, ingest),
        (combined, corrected, calibrate),
    ):
        fingerprint = _fingerprint_folder(spark, source)
        if not files.exists(
            spark, get_marker_path(fingerprint, _fingerprint_folder(spark, table))
        ):
            stage()
            marker_path = get_marker_path(
                fingerprint, _fingerprint_folder(spark, table)
            )
            files.write_json(spark, marker_path, {"source": source, "table": table})
    return spark.read.parquet(corrected)


def _fingerprint_folder(spark: SparkSession, folder: str) -> list | None:
    """Fingerprint a folder by file paths, sizes and modification times without reading contents."""
    if not files.exists(spark, folder):
        return None
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    digest = listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return [digest, sorted(files.list_matching(spark, folder, HIDDEN_FILES).items())]
