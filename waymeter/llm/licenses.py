"""License detection by matching digests of canonicalized text.

Canonicalization removes what the SPDX matching guidelines consider insignificant: case, whitespace,
punctuation, comment markers, list numbers, copyright lines, copyright holder names and spelling
variants. The digest of each whole document, paragraph and line, and of each sentence on a copyright
line, is then hash-joined to the digests of known license texts. A text with a modified clause, or a
sentence that only mentions a license, does not match.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import measured
from waymeter.llm.frames import bind, quoted_col, read_table, text_or_empty
from waymeter.llm.license_texts import (
    LICENSE_CATEGORIES,
    iter_builtin_digests,
    iter_builtin_texts,
)

# Maps spelling variants, matched as substrings, to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# These patterns expect lower-case text with a line feed before every line.
_BLANK_LINE = r"\n[ \t\r]*+(?=\n)"
_COPYRIGHT = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4}"
    r"|copyright (?!holder|owner|notice)[^\n]{0,80}\b(?:authors|contributors|inc|llc|ltd)\b)[^\n]*+"
)
_LIST_NUMBER = r"(?:\d{1,2}[.)]|\((?:\d{1,2}|[a-z])\)|[a-z]\))(?=[ \t])"
_LINE_START = r"\n[^\p{L}\p{N}\n\f©(]*+"
_LINE_NOISE = rf"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_NUMBER})"
_SENTENCE_END = r"[.;][ \t]++(?=\p{L})|(?=all rights reserved)"
_PUNCTUATION = r"[^\p{L}\p{N}&\n\f]+"

# Match the copyright holder's name in canonicalized BSD, MIT and ISC texts. All of these texts
# contain the disclaimer prefix.
_DISCLAIMER_PREFIX = "innoeventshall"
_COPYRIGHT_HOLDER = "|".join(
    f"(?<={before}).{{0,160}}?(?={after})"
    for before, after in (
        (_DISCLAIMER_PREFIX, "beliableforany"),
        ("neitherthename", "maybeusedtoendorse"),
        ("softwareisprovided", "asisandanyexpress"),
        ("softwareisprovidedasisand", "disclaimsallwarranties"),
    )
)


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the whole text's canonical form, or null if that form is empty."""
    return _hash_text_unit(
        _without(_canonicalize_lines(_lowercase_text(text)), "\n", "\f")
    )


def build_catalog(license_texts: DataFrame) -> DataFrame:
    """Build a catalog of ``license``, ``category`` and ``digest`` by hashing each row's ``text``.

    Catalogs can be combined with ``union``.
    """
    return license_texts.select(
        "license", "category", canonical_digest(text_or_empty("text")).alias("digest")
    )


def load_builtin_catalog(spark: SparkSession) -> DataFrame:
    """Load the catalog of common licenses, including their file headers and one-line notices."""
    license_texts, digests = (
        spark.createDataFrame(
            pa.table(list(zip(*rows)), names=["license", "category", value_column])
        )
        for rows, value_column in (
            (iter_builtin_texts(), "text"),
            (iter_builtin_digests(), "digest"),
        )
    )
    return build_catalog(
        license_texts.repartition(spark.sparkContext.defaultParallelism)
    ).union(digests)


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from files named ``<category>/<license>.txt``, such as SPDX's full texts."""
    files = spark.read.text(directory, wholetext=True, recursiveFileLookup=True)
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    license_texts = files.select(
        F.regexp_extract(path, r"([^/]+?)(\.txt)?$", 1).alias("license"),
        F.regexp_extract(path, "([^/]+)/[^/]+$", 1).alias("category"),
        F.col("value").alias("text"),
    )
    return build_catalog(license_texts)


def find_licenses(
    documents: DataFrame,
    catalog: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per match with ``id``, ``license``, ``category``, ``scope`` and ``position``.

    ``scope`` is ``document``, ``paragraph``, ``line`` or, on copyright lines, ``sentence``, and
    ``position`` is the 1-based index of that unit. Paragraphs are delimited by blank lines, so a
    comment block is one paragraph. A text listed under several licenses in the catalog matches all
    of them. The catalog's digests are broadcast if they fit, and no text is shuffled.

    Null and empty texts match nothing, long texts are not truncated, and duplicate rows produce
    duplicate matches. Empty input gives empty output, and other columns are not read.
    """
    catalog = (
        load_builtin_catalog(documents.sparkSession) if catalog is None else catalog
    )
    catalog_digests = measured(
        catalog.select("digest", "license", "category").distinct()
    )

    def hash_by_scope(lowercased: Column, lines: Column) -> Column:
        joined_lines = _without(lines, "\n")
        copyright_lines = F.regexp_extract_all(
            lowercased, F.lit(f"{_LINE_START}({_COPYRIGHT})")
        )
        sentences = F.regexp_replace(
            F.array_join(copyright_lines, "\n"), _SENTENCE_END, "\n"
        )
        scopes = {
            "document": F.array(_without(joined_lines, "\f")),
            "paragraph": F.array_remove(F.split(joined_lines, "\f"), ""),
            "line": F.split(F.substr(_without(lines, "\f"), F.lit(2)), "\n"),
            "sentence": F.array_remove(
                F.split(_normalize_letters(sentences), "\n"), ""
            ),
        }
        return F.create_map(
            *(
                map_arg
                for scope, texts in scopes.items()
                for map_arg in (F.lit(scope), F.transform(texts, _hash_text_unit))
            )
        )

    def canonicalize_and_hash(lowercased: Column) -> Column:
        return bind(
            _canonicalize_lines(lowercased),
            lambda lines: hash_by_scope(lowercased, lines),
        )

    scope_digests = documents.select(
        quoted_col(id_column).alias("id"),
        F.explode(
            bind(_lowercase_text(text_or_empty(text_column)), canonicalize_and_hash)
        ).alias("scope", "digests"),
    )
    unit_digests = scope_digests.selectExpr(
        "id", "scope", "posexplode(digests) AS (place, digest)"
    )
    matches = catalog_digests.join_to(
        unit_digests.filter("digest IS NOT NULL"), "digest", "id"
    )
    return matches.selectExpr(
        "id", "license", "category", "scope", "place + 1 AS position"
    )


def classify_documents(
    documents: DataFrame,
    catalog: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``id``, sorted ``licenses`` and most restrictive ``category``.

    Unmatched rows get an empty list and a null category. Categories not in ``LICENSE_CATEGORIES``
    rank as the most restrictive. Rows with the same ID, including null, share their matches.
    """
    category_rank = F.nullif(
        F.array_position(F.lit(list(LICENSE_CATEGORIES)), F.col("category")), F.lit(0)
    )
    restrictiveness = F.struct(
        F.nvl(category_rank, F.lit(len(LICENSE_CATEGORIES) + 1)), "category"
    )
    licenses_by_id = (
        find_licenses(documents, catalog, id_column, text_column)
        .groupBy(F.struct("id").alias("key"))
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.max(restrictiveness)["category"].alias("category"),
        )
    )
    keys = documents.select(F.struct(quoted_col(id_column).alias("id")).alias("key"))
    return keys.join(licenses_by_id, "key", "left").selectExpr(
        "key.id", "nvl(licenses, array()) AS licenses", "category"
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses detected in each document using the built-in catalog."""
    classified = classify_documents(read_table(spark, source, "documents"))
    return classified.withColumnRenamed("id", "doc_id")


def _lowercase_text(text: Column) -> Column:
    return F.concat(F.lit("\n"), F.lower(text))


def _canonicalize_lines(lowercased: Column) -> Column:
    """Return the canonical form, with a line feed before each line and a form feed on blank lines."""
    lines = F.regexp_replace(lowercased, _BLANK_LINE, "\n\f")
    return _normalize_letters(F.regexp_replace(lines, _LINE_NOISE, "\n"))


def _normalize_letters(lines: Column) -> Column:
    normalized = F.regexp_replace(lines, _PUNCTUATION, "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return normalized


def _without(text: Column, *characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def _hash_text_unit(unit: Column) -> Column:
    without_holder = F.when(
        unit.contains(_DISCLAIMER_PREFIX), F.regexp_replace(unit, _COPYRIGHT_HOLDER, "")
    )
    return F.when(unit != "", F.sha2(without_holder.otherwise(unit), 256))
