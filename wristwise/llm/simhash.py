"""Near-duplicate detection by SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from xxhash import xxh64_intdigest

from wristwise.llm.batches import Columns, apply_arrow_udf
from wristwise.llm.documents import (
    ID,
    TEXT,
    deduplicate_by_id,
    valid_utf8_text,
    exclude_ids,
)
from wristwise.llm.pigeonring import FINGERPRINT_BITS, find_near_duplicate_edges
from wristwise.operators.components import find_connected_components
from wristwise.operators.joins import lookup
from wristwise.session import shuffle_file_cleanup, stage

SHINGLE_SEED = 42
TASK_LINKS = 10_000


def simhash(data: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words hashes to zero.
    """
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def fingerprint(shingle_words: int) -> Column:
    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        return {
            "bits": [
                simhash(data, shingle_words)
                for data in batch[TEXT].cast(pa.large_binary()).to_pylist()
            ]
        }

    return apply_arrow_udf(compute_fingerprints, "bits long", valid_utf8_text())["bits"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the near-duplicate group's ``component_id`` for each input row.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``, and each group is a
    connected component. Its id is its minimum ``doc_id``, which is null only if all of its ids are null. Texts
    without words get no special handling. Fingerprints are deduplicated before the search, so a group of exact
    duplicates costs no more than a single text.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    with shuffle_file_cleanup(docs.sparkSession):
        hashed = stage(docs.select(ID, fingerprint(shingle_words).alias("fingerprint")))
        distinct = stage(
            hashed.groupBy("fingerprint").agg(
                F.min(ID).alias("first_id"), count("*").alias("rows")
            )
        )
        edges = find_near_duplicate_edges(
            distinct, max_distance, bucket_size
        ).withColumn("graph", lit(0))
        roots = find_connected_components(edges, ["graph"], TASK_LINKS).select(
            col("node").alias("fingerprint"), "root"
        )
        duplicates = distinct.join(roots, "fingerprint", "left").where(
            col("root").isNotNull() | (col("rows") > 1)
        )
        duplicates = stage(
            duplicates.withColumn("root", coalesce("root", "fingerprint"))
        )
        component_ids = duplicates.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        groups = lookup(duplicates, component_ids, ["root"]).select(
            "fingerprint", "component_id"
        )
        grouped = lookup(hashed, groups, ["fingerprint"], "left")
    return grouped.select(
        ID, "fingerprint", coalesce("component_id", ID).alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate by id, then keep the lowest-id document in each near-duplicate group, with its columns unchanged."""
    docs = deduplicate_by_id(docs)
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_ids(docs, groups.where(col(ID) != col("component_id")))
