"""SimHash near-duplicate detection using connected components of fingerprints within a Hamming distance."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from tallybook.llm.components import connected_components
from tallybook.llm.expressions import text_or_empty
from tallybook.llm.gray_index import find_hamming_edges
from tallybook.llm.rows import (
    PassthroughColumns,
    select_canonical_rows,
    filter_canonical_rows,
    row_key,
)
from tallybook.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Shingles per chunk when unpacking bits to bytes for counting. Small enough that each count fits in 16 bits.
COUNT_CHUNK_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text: the bits set in over half of its shingle hashes.

    A-Z are lower-cased and words are joined by one space. Repeated shingles count each time. A text shorter
    than a shingle is treated as a single shingle, and a text without words has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [_fingerprint(text.as_py(), shingle_words) for text in texts],
                pa.int64(),
            )

    return fingerprints(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` to every row, and drop ``text``.

    All fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives. A
    component's id is its smallest ``doc_id``, or null if all its ids are null. Exactly one row with that id is
    kept, even if rows are duplicated. Null texts and texts without words have fingerprint 0 and are linked as
    usual. Empty input gives empty output, and result columns replace input columns of the same name.
    """
    passthrough = PassthroughColumns(docs, leave_out=("text",))
    labelled_df = _label_near_duplicates(
        passthrough, shingle_words, max_distance
    ).withColumnsRenamed({"bits": "fingerprint", "keep_id": "component_id"})
    return passthrough.restore(
        labelled_df, "fingerprint", "component_id", "group_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, one per component, with all input columns."""
    passthrough = PassthroughColumns(docs.select("doc_id", "text"), leave_out=("text",))
    return filter_canonical_rows(
        docs, _label_near_duplicates(passthrough, shingle_words, max_distance)
    )


def _label_near_duplicates(
    passthrough: PassthroughColumns, shingle_words: int, max_distance: int
) -> DataFrame:
    df = materialize(
        passthrough.beside(key=row_key(), bits=simhash(text_or_empty(), shingle_words))
    )
    roots = connected_components(
        find_hamming_edges(df, max_distance)
    ).withColumnRenamed("node", "bits")
    return select_canonical_rows(
        df.join(roots, "bits", "left").withColumn("root", coalesce("root", "bits")),
        "root",
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNT_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + COUNT_CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
