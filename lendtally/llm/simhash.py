"""Near-duplicate detection with SimHash (Charikar): similar texts get fingerprints that differ in few bits.

Exact duplicates share a fingerprint, so they are searched only once. The search shuffles only fingerprints and ids.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct
from xxhash import xxh64_intdigest

from lendtally.functions.skew import salted_join
from lendtally.llm.columns import (
    quoted_col,
    row_key,
    unique_column_name,
    utf8_bytes,
    with_arrow_columns,
)
from lendtally.llm.components import connected_components
from lendtally.llm.hamming import build_similarity_edges
from lendtally.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_SHINGLES_PER_STEP = 2**15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise strict majority of the XXH64 hashes of a text's shingles, as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxh64_intdigest,
            map(b" ".join, zip(*shifted_words, strict=False)),
            repeat(HASH_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; no such pair is missed.
    Null and blank texts have fingerprint 0 and are matched like any other. Texts are never truncated. Duplicate
    rows each get an output row. Ids play no part in matching and may be non-unique or null; a component with only
    null ids has a null ``component_id``. No other columns are read or returned. Empty input produces empty output.
    """
    fingerprints_df, members_df, representatives_df = _find_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    component_ids_df = representatives_df.select(
        "root", col("first.id").alias("component_id")
    )
    labels_df = salted_join(
        members_df.select("fingerprint", "root"),
        component_ids_df,
        ["root"],
        by="fingerprint",
    )
    labeled_df = salted_join(fingerprints_df, labels_df, ["fingerprint"], by="doc")
    return labeled_df.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to the single row with the lowest id, keeping all columns.

    Null ids sort last. Ties on id are broken by hash; among rows with the same id and text, an arbitrary one is kept.
    """
    _, _, representatives_df = _find_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    key = unique_column_name(docs, "doc")
    row_number_column = unique_column_name(docs, "copy")
    # Spark also applies the one-row-per-key limit before the shuffle, and the join reuses that shuffle.
    return (
        docs.withColumn(key, row_key(id_column, text_column))
        .withColumn(
            row_number_column, row_number().over(Window.partitionBy(key).orderBy(key))
        )
        .filter(col(row_number_column) == 1)
        .join(representatives_df.select(col("first.doc").alias(key)), key, "left_semi")
        .drop(key, row_number_column)
    )


def _find_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, each fingerprint's component ``root``, and each component's ``first`` document."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": pa.array(
                [compute_simhash(text, shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )
        }

    texts_df = docs.select(
        quoted_col(id_column).alias("id"),
        row_key(id_column, text_column).alias("doc"),
        utf8_bytes(text_column).alias("text"),
    )
    fingerprints_df = materialize(
        with_arrow_columns(
            texts_df, [col("text")], compute_fingerprints, "fingerprint long"
        ).drop("text")
    )
    sort_key = struct(col("id").isNull().alias("is_unnamed"), "id", "doc")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges_df = materialize(build_similarity_edges(distinct_df, max_distance))
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    members_df = materialize(with_roots_df)
    return (
        fingerprints_df,
        members_df,
        members_df.groupBy("root").agg(F.min("first").alias("first")),
    )
