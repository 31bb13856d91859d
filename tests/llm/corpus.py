"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
import struct
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waymeter.settings import BROADCAST_BYTES

TEXT_SCHEMA = "doc_id bigint, text string"
NO_BROADCAST_CONF = {BROADCAST_BYTES.key: "0"}

# Column names that operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "size",
    "row",
    "count",
    "digest",
    "bucket",
    "_salt",
    "a.b",
    "two words",
]


def create_test_df(spark, schema, rows):
    """Create a DataFrame from tuples, adding extra columns to expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` of bigints, strings and bytes, skipping nulls."""
    state = 42
    for value in (value for value in values if value is not None):
        data = struct.pack("<q", value) if isinstance(value, int) else value
        state = xxhash.xxh64_intdigest(
            data.encode() if isinstance(data, str) else data, state
        )
    return state - 2**64 * (state >= 2**63)


def words(seed, count, vocab_size=10**6):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def replace_random_words(original_words, seed, num_edits):
    """Replace ``num_edits`` random words with new ones and return the joined text."""
    edited_words = list(original_words)
    rng = random.Random(seed)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"x{seed}y{index}"
    return " ".join(edited_words)


def shingles(text, length=5):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(tokens) - length + 1, 1)) if tokens else []
    return {tuple(tokens[start : start + length]) for start in starts}


def find_similar_pairs(sets, threshold_pct=75):
    """Return the Jaccard similarity of every id pair at or above the threshold."""
    return {
        (left, right): intersection / union
        for left, right in combinations(sorted(sets), 2)
        if (intersection := len(sets[left] & sets[right]))
        and 100 * intersection
        >= threshold_pct * (union := len(sets[left] | sets[right]))
    }


def components(ids, edges):
    groups = {node: {node} for node in ids}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}
