"""Read tracker files of one data type from a mixed directory tree without opening files of other types.

Files can be stored anywhere in the tree as ``<wearer_id>_<upload_id>_<original name>``. The percent sign and any
characters not allowed in a path are percent-encoded. The ID prefix stops Spark from treating names that start with
a dot or an underscore as hidden.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_validate_utf8,
    url_encode,
)

from wristwise.functions.headers import data_type_of
from wristwise.functions.numbers import alias_columns
from wristwise.session import materialize, settings
from wristwise.sources.files import percent_decode, source_file
from wristwise.sources.folders import list_input_files

STORED_NAME_PATTERN = r"(?s)^(?:(-?\d+)_(-?\d+)_)?(.*)\z"
OPEN_COST_BYTES = 64 * 2**10


def build_stored_name(
    wearer_id: Column, upload_id: Column, file_name: Column
) -> Column:
    """Build the file name under which an upload is stored."""
    encoded_name = replace(
        replace(url_encode(file_name), lit("+"), lit("%20")), lit("*"), lit("%2A")
    )
    return concat_ws("_", wearer_id, upload_id, encoded_name)


def small_file_tuning(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that distributes file listing and name filtering, and packs many files into each task.

    By default, listing and filtering run on the driver, and every 32 files add a task to each downstream stage.
    """
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 1,
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.execution.arrow.localRelationThreshold": 0,
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
    }
    return settings(spark, overrides)


def read_files_of_type(
    spark: SparkSession, directory: str, data_type: str
) -> DataFrame:
    """Return one row per file whose original name indicates ``data_type``.

    The columns are ``path``, ``file_name``, ``upload_id``, ``wearer_id`` and ``content``. The IDs are null if the
    stored name has no ID prefix. The content is null if the file is empty or not valid UTF-8.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )

    def select_matching_files(
        df: DataFrame, path: Column, stored_name: Column, content: Column
    ) -> DataFrame:
        wearer_id, upload_id, encoded_name = (
            regexp_extract(stored_name, STORED_NAME_PATTERN, group)
            for group in (1, 2, 3)
        )
        id_cols = {
            "upload_id": upload_id.try_cast("long"),
            "wearer_id": wearer_id.try_cast("long"),
        }
        file_cols = {
            "path": regexp_replace(path, "^(\\w+):///", "$1:/"),
            "file_name": percent_decode(encoded_name),
        }
        matching_df = df.where(data_type_of(file_cols["file_name"]) == data_type)
        return matching_df.select(
            *alias_columns(file_cols | id_cols),
            try_validate_utf8(content.cast("string")).alias("content"),
        )

    non_empty_df = select_matching_files(
        files_df, col("_metadata.file_path"), source_file(), col("content")
    )
    # Spark's readers skip empty files, so recover them from the file listing that Spark has already built.
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(list_input_files(files_df), pa.string())})
    )
    path = col("path")
    listed_df = select_matching_files(
        paths_df, path, percent_decode(substring_index(path, "/", -1)), lit(None)
    )
    return non_empty_df.unionByName(
        materialize(
            listed_df.join(
                non_empty_df.select("path").hint("merge"), "path", "left_anti"
            )
        )
    )
